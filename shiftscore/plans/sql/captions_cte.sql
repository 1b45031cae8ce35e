-- Titles and captions of the report departments.
caps AS (
    SELECT department, 'RABU, 15 JANUARI 2025 12:00' AS stamp,
           'SAFETY ' || upper(department) || chr(10) || 'UPDATE : ' || 'RABU, 15 JANUARI 2025 12:00' AS title,
           '*SAFETY ' || upper(department) || '*' || chr(10) || '*UPDATE : ' || 'RABU, 15 JANUARI 2025 12:00' || '*' AS caption
    FROM (SELECT DISTINCT department FROM card WHERE coalesce(inspection_plan, 0) <> 0 AND department IS NOT NULL) d
)
