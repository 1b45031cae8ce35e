SELECT person_id, block, layer_num, total_ach, name, CAST(row_number() OVER (ORDER BY layer_num ASC, total_ach DESC NULLS LAST, name ASC NULLS LAST, person_id ASC, block ASC) AS INTEGER) AS rank FROM card WHERE coalesce(inspection_plan, 0) <> 0
