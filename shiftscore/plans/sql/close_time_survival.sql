WITH closed AS (SELECT record_key, first(valid_from ORDER BY seq) AS day FROM status_periods WHERE status = 'CLOSED' GROUP BY record_key),
last_seen AS (SELECT max(try_strptime(regexp_extract(archive, '_([0-9]{8})(\.[A-Za-z0-9]+)?$', 1), '%Y%m%d')::DATE) AS day FROM finding_rows),
lasted AS (
    SELECT trim(f.owner_company, ' ') AS owner_company, c.record_key IS NOT NULL AS closes,
           CASE WHEN c.record_key IS NULL THEN l.day ELSE c.day END - CAST(f.event_ts AS DATE) AS days
    FROM facts f CROSS JOIN last_seen l LEFT JOIN closed c ON c.record_key = f.record_key
    WHERE f.dataset = 'findings' AND f.event_ts IS NOT NULL
),
daily AS (
    SELECT owner_company, days, count(*) AS n, count(*) FILTER (WHERE closes) AS n_closed FROM lasted WHERE days >= 0 GROUP BY ALL
),
risk AS (
    SELECT *, sum(n) OVER (PARTITION BY owner_company ORDER BY days DESC) AS n_at_risk FROM daily
)
SELECT owner_company, CAST(days AS INTEGER) AS days, CAST(n_at_risk AS BIGINT) AS n_at_risk, n_closed,
       product(1 - n_closed / n_at_risk) OVER (PARTITION BY owner_company ORDER BY days) AS survival
FROM risk WHERE n_closed > 0
