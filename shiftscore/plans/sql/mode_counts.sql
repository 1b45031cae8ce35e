SELECT week_key, trim(person_id) AS person_id,
       count(*) FILTER (WHERE upper(trim(mode)) = 'POST EVENT') AS post_event,
       count(*) FILTER (WHERE upper(trim(mode)) IN ('REAL TIME', 'REALTIME')) AS real_time
FROM facts WHERE week_key IS NOT NULL AND trim(person_id) <> '' AND dataset IN ('findings', 'observations', 'oak') GROUP BY week_key, trim(person_id)
