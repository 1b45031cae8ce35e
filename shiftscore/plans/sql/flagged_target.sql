SELECT person_id, block, flagged_plan FROM card
