WITH x AS (
    SELECT trim(owner_company) AS owner_company, upper(trim(status)) AS st,
           CASE WHEN upper(trim(status)) = 'PROGRESS' AND due IS NOT NULL
                THEN CAST(due AS TIMESTAMP) - TIMESTAMP '2025-01-15 12:00:00' END AS ttd
    FROM (SELECT *, CASE WHEN regexp_matches(regexp_replace(due_text, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$') THEN TRY_CAST(try_strptime(lower(regexp_replace(due_text, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '%d-%b-%Y') AS DATE) END AS due FROM facts WHERE dataset = 'findings') y
)
SELECT owner_company, count(*) AS n_findings,
       count(*) FILTER (WHERE st IN ('OPEN', 'SUBMITTED')) AS n_open,
       count(*) FILTER (WHERE st = 'PROGRESS') AS n_progress,
       count(*) FILTER (WHERE st = 'OVERDUE') AS n_overdue,
       count(*) FILTER (WHERE st = 'PROGRESS' AND ttd IS NOT NULL AND ttd < INTERVAL 20 DAY) AS n_due_soon,
       count(*) FILTER (WHERE st = 'PROGRESS' AND ttd < INTERVAL 0 SECOND) AS n_past_due
FROM x GROUP BY owner_company
