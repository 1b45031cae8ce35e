SELECT department, CAST(row_number() OVER (ORDER BY department) AS INTEGER) AS ord
FROM (SELECT DISTINCT department FROM card WHERE coalesce(inspection_plan, 0) <> 0 AND department IS NOT NULL) d
