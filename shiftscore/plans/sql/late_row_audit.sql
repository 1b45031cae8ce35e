WITH r AS (
    SELECT 'findings' AS dataset, archive, year, month, day, hour, minute FROM finding_rows
    UNION ALL SELECT 'observations', archive, year, month, day, hour, minute FROM observation_rows
    UNION ALL SELECT 'coachings', archive, year, month, day, hour, minute FROM coaching_rows
    UNION ALL SELECT 'oak', archive, year, month, day, hour, minute FROM oak_rows
),
t AS (SELECT dataset, try_strptime(regexp_extract(archive, '_([0-9]{8})(\.[A-Za-z0-9]+)?$', 1), '%Y%m%d')::DATE AS arch, ts FROM (SELECT *, CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 AND day >= 1 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59 AND day <= day(last_day(make_date(year, month, 1))) THEN make_timestamp(year, month, day, hour, minute, 0) END AS ts FROM r) x WHERE ts IS NOT NULL)
SELECT dataset, strftime(ts, '%G-W%V') AS week_key, count(*) AS n_rows,
       count(*) FILTER (WHERE arch > CAST(date_trunc('week', ts) AS DATE) + 6) AS n_late,
       CAST(max(arch - CAST(ts AS DATE)) AS INTEGER) AS max_lag_days
FROM t GROUP BY dataset, strftime(ts, '%G-W%V')
