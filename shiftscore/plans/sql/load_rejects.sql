WITH r AS (
    SELECT 'findings' AS dataset, archive, member, row_ord, task_id AS raw_key, due_text, year, month, day, hour, minute FROM finding_rows
    UNION ALL SELECT 'observations', archive, member, row_ord, record_id, NULL, year, month, day, hour, minute FROM observation_rows
    UNION ALL SELECT 'coachings', archive, member, row_ord, record_id, NULL, year, month, day, hour, minute FROM coaching_rows
    UNION ALL SELECT 'oak', archive, member, row_ord, record_id, NULL, year, month, day, hour, minute FROM oak_rows
),
k AS (SELECT *, CASE WHEN regexp_replace(regexp_replace(raw_key, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('', 'nan') THEN NULL ELSE regexp_replace(regexp_replace(raw_key, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') END AS ck, CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 AND day >= 1 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59 AND day <= day(last_day(make_date(year, month, 1))) THEN make_timestamp(year, month, day, hour, minute, 0) END AS ts, CASE WHEN regexp_matches(regexp_replace(due_text, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$') THEN TRY_CAST(try_strptime(lower(regexp_replace(due_text, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '%d-%b-%Y') AS DATE) END AS due FROM r),
reasons AS (
    SELECT DISTINCT dataset, archive, member, row_ord,
        list_filter([CASE WHEN ck IS NULL THEN 'bad_key' END,
                     CASE WHEN ts IS NULL THEN 'bad_time' END,
                     CASE WHEN dataset = 'findings' AND due_text IS NOT NULL
                          AND regexp_replace(due_text, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND due IS NULL THEN 'bad_due' END],
                    lambda x: x IS NOT NULL) AS reasons
    FROM k
)
SELECT * FROM reasons WHERE len(reasons) > 0
