WITH parts AS (
    SELECT year, month, day, hour, minute FROM finding_rows
    UNION SELECT year, month, day, hour, minute FROM observation_rows
    UNION SELECT year, month, day, hour, minute FROM coaching_rows
    UNION SELECT year, month, day, hour, minute FROM oak_rows
)
SELECT year, month, day, hour, minute, ts AS event_ts, strftime(ts, '%G-W%V') AS week_key
FROM (SELECT *, CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 AND day >= 1 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59 AND day <= day(last_day(make_date(year, month, 1))) THEN make_timestamp(year, month, day, hour, minute, 0) END AS ts FROM parts) t
