WITH counted AS (
    SELECT regexp_replace(regexp_replace(task_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') AS record_key,
           try_strptime(regexp_extract(archive, '_([0-9]{8})(\.[A-Za-z0-9]+)?$', 1), '%Y%m%d')::DATE AS day, archive, member, row_ord, status,
           regexp_replace(due_text, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS due
    FROM finding_rows
),
updates AS (
    SELECT *, CASE WHEN regexp_matches(due, '^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$') THEN TRY_CAST(try_strptime(lower(due), '%d-%b-%Y') AS DATE) END AS due_date
    FROM counted WHERE record_key NOT IN ('', 'nan') AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key, day ORDER BY archive DESC, member DESC, row_ord DESC) = 1
),
first_set AS (
    SELECT * FROM updates WHERE due_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY record_key, due_date ORDER BY day) = 1
)
SELECT record_key, due_date, day AS set_on, status FROM first_set f
WHERE upper(trim(status)) IS DISTINCT FROM 'CLOSED' AND day <= due_date AND due_date < (SELECT max(day) FROM updates)
  AND NOT EXISTS (SELECT 1 FROM updates u WHERE u.record_key = f.record_key AND u.day > f.day AND u.day <= f.due_date)
