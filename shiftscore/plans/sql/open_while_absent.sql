WITH days AS (
    SELECT person_id, week_start + i AS day, absent
    FROM (SELECT person_id, week_start, unnest([0, 1, 2, 3, 4, 5, 6]) AS i,
                 unnest([mon, tue, wed, thu, fri, sat, sun]) IS NOT NULL AS absent FROM roster) r
),
absent AS (SELECT person_id, CAST(day AS DATE) AS day FROM days GROUP BY ALL HAVING bool_and(absent))
SELECT f.record_key, trim(f.person_id, ' ') AS person_id, count(DISTINCT a.day) AS n_days, min(a.day) AS first_day, max(a.day) AS last_day
FROM facts f JOIN status_periods p ON f.dataset = 'findings' AND p.record_key = f.record_key AND p.status IN ('OPEN', 'SUBMITTED')
             JOIN absent a ON a.person_id = trim(f.person_id, ' ') AND a.day >= p.valid_from AND (p.valid_to IS NULL OR a.day < p.valid_to)
GROUP BY ALL
