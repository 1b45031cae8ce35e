SELECT department, dept_rank, person_id, block, total_ach FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY department ORDER BY layer_num ASC, total_ach DESC NULLS LAST, name ASC NULLS LAST, person_id ASC, block ASC) AS INTEGER) AS dept_rank
    FROM card WHERE coalesce(inspection_plan, 0) <> 0 AND department IS NOT NULL) t
WHERE dept_rank <= 30
