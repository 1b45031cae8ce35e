-- Keyed, enriched facts of the four landed tables (DuckDB dialect).
landed AS (
    SELECT 'findings' AS dataset, archive, member, row_ord, task_id AS raw_key, person_id,
           mode, source, subcategory, status, due_text, owner_company, owner, created_text,
           reporter, reporter_company, description, photo, NULL AS coachee_id, NULL AS observee_id,
           year, month, day, hour, minute
    FROM finding_rows
    UNION ALL
    SELECT 'observations', archive, member, row_ord, record_id, person_id, mode, NULL, NULL,
           NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, year, month, day, hour, minute
    FROM observation_rows
    UNION ALL
    SELECT 'coachings', archive, member, row_ord, record_id, person_id, NULL, NULL, NULL,
           NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, coachee_id, NULL,
           year, month, day, hour, minute
    FROM coaching_rows
    UNION ALL
    SELECT 'oak', archive, member, row_ord, record_id, person_id, mode, NULL, NULL,
           NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, observee_id, year, month, day, hour, minute
    FROM oak_rows WHERE upper(role) = 'OBSERVER'
),
keyed AS (
    SELECT *, CASE WHEN k IN ('', 'nan') THEN NULL ELSE k END AS record_key
    FROM (SELECT *, regexp_replace(regexp_replace(raw_key,
              '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
              '', 'g'), '\.0$', '') AS k FROM landed) t
),
last_rows AS (
    SELECT * FROM keyed WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset, record_key
                               ORDER BY archive DESC, member DESC, row_ord DESC) = 1
),
timed AS (
    SELECT *, CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 AND day >= 1
                    AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
                    AND day <= day(last_day(make_date(year, month, 1)))
               THEN make_timestamp(year, month, day, hour, minute, 0) END AS event_ts
    FROM last_rows
),
facts AS (
    SELECT dataset, record_key, person_id, event_ts, strftime(event_ts, '%G-W%V') AS week_key,
           mode, source, subcategory, status, due_text, owner_company,
           CASE WHEN dataset = 'findings' THEN EXISTS (
               SELECT 1 FROM flag_subcategories l
               WHERE upper(trim(l.subcategory)) = upper(trim(timed.subcategory))) END AS flagged,
           archive || '::' || member AS source_file,
           owner, created_text, reporter, reporter_company, description, photo,
           coachee_id, observee_id
    FROM timed
)
