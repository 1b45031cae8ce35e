WITH r AS (
    SELECT CASE WHEN regexp_replace(regexp_replace(task_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('', 'nan') THEN NULL ELSE regexp_replace(regexp_replace(task_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') END AS k, archive, member, row_ord, try_strptime(regexp_extract(archive, '_([0-9]{8})(\.[A-Za-z0-9]+)?$', 1), '%Y%m%d')::DATE AS d,
           trim(owner_company) AS company, upper(trim(status)) = 'OVERDUE' AS od
    FROM finding_rows
),
days AS (SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2024-11-04', DATE '2025-02-02', INTERVAL 1 DAY) t(g)),
latest AS (
    SELECT days.day, r.k, r.company, r.od FROM days JOIN r ON r.d <= days.day AND r.k IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY days.day, r.k ORDER BY r.archive DESC, r.member DESC, r.row_ord DESC) = 1
)
SELECT day, company AS owner_company, count(*) AS n_known, count(*) FILTER (WHERE od) AS n_overdue
FROM latest GROUP BY day, company
