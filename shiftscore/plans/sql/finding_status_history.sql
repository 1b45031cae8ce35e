WITH r AS (
    SELECT DISTINCT CASE WHEN regexp_replace(regexp_replace(task_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('', 'nan') THEN NULL ELSE regexp_replace(regexp_replace(task_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') END AS k, archive, member, row_ord, upper(trim(status)) AS st
    FROM finding_rows
),
l AS (
    SELECT *, lag(st) OVER w AS prev, row_number() OVER w AS rn, try_strptime(regexp_extract(archive, '_([0-9]{8})(\.[A-Za-z0-9]+)?$', 1), '%Y%m%d')::DATE AS vf
    FROM r WHERE k IS NOT NULL
    WINDOW w AS (PARTITION BY k ORDER BY archive, member, row_ord)
),
s AS (SELECT * FROM l WHERE rn = 1 OR prev IS DISTINCT FROM st)
SELECT k AS record_key, CAST(row_number() OVER w2 AS INTEGER) AS seq, st AS status, vf AS valid_from,
       lead(vf) OVER w2 AS valid_to
FROM s WINDOW w2 AS (PARTITION BY k ORDER BY archive, member, row_ord)
