SELECT person_id, block, CAST(n_active AS INTEGER) AS n_active, total_ach FROM card
