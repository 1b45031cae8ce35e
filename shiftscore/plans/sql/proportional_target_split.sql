SELECT person_id, block, coalesce(is_special, false) AS is_special, inspection_plan, hazard_plan FROM card
