SELECT record_key, status, event_ts,
       CASE WHEN upper(trim(status)) IN ('OPEN', 'SUBMITTED') AND event_ts IS NOT NULL
            THEN TIMESTAMP '2025-01-15 12:00:00' - event_ts END AS open_age
FROM facts WHERE dataset = 'findings'
