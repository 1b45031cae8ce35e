WITH k AS (
    SELECT *, CASE WHEN regexp_replace(regexp_replace(task_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('', 'nan') THEN NULL ELSE regexp_replace(regexp_replace(task_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') END AS rk, CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 AND day >= 1 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59 AND day <= day(last_day(make_date(year, month, 1))) THEN make_timestamp(year, month, day, hour, minute, 0) END AS ts,
           regexp_extract(archive, '_([0-9]{8})(\.[A-Za-z0-9]+)?$', 1) AS ad
    FROM finding_rows
),
b1 AS (
    SELECT rk, strftime(ts, '%G-W%V') AS w1 FROM k WHERE rk IS NOT NULL AND ad < '20250101'
    QUALIFY row_number() OVER (PARTITION BY rk ORDER BY archive DESC, member DESC, row_ord DESC) = 1
),
b2 AS (SELECT DISTINCT rk FROM k WHERE rk IS NOT NULL AND NOT (ad < '20250101')),
fin AS (
    SELECT rk, ts, status FROM k WHERE rk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rk ORDER BY archive DESC, member DESC, row_ord DESC) = 1
)
SELECT fin.rk AS record_key, fin.ts AS event_ts,
       CASE WHEN b2.rk IS NOT NULL THEN coalesce(b1.w1, strftime(fin.ts, '%G-W%V')) ELSE b1.w1 END AS week_key,
       fin.status
FROM fin LEFT JOIN b1 USING (rk) LEFT JOIN b2 USING (rk)
