SELECT person_id, block, CAST(present_days AS INTEGER) AS present_days, present_days <= 4 AS gated FROM card
