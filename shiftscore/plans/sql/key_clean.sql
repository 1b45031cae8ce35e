WITH raw AS (
    SELECT DISTINCT 'findings' AS dataset, task_id AS raw_key FROM finding_rows
    UNION ALL SELECT DISTINCT 'observations', record_id FROM observation_rows
    UNION ALL SELECT DISTINCT 'coachings', record_id FROM coaching_rows
    UNION ALL SELECT DISTINCT 'oak', record_id FROM oak_rows
)
SELECT dataset, raw_key, CASE WHEN regexp_replace(regexp_replace(raw_key, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('', 'nan') THEN NULL ELSE regexp_replace(regexp_replace(raw_key, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') END AS clean_key FROM raw
