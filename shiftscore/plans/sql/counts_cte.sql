-- Eight activity counts per ISO week and trimmed person.
counts AS (
    SELECT week_key, trim(person_id) AS person_id,
           count(*) FILTER (WHERE dataset = 'findings' AND upper(trim(source)) = 'INSPEKSI') AS inspection,
           count(*) FILTER (WHERE dataset = 'findings' AND upper(trim(source)) = 'HAZARD') AS hazard,
           count(*) FILTER (WHERE dataset = 'findings' AND flagged) AS flagged,
           count(*) FILTER (WHERE dataset = 'oak') AS oak,
           count(*) FILTER (WHERE dataset = 'observations') AS observation,
           count(*) FILTER (WHERE dataset = 'coachings') AS coaching,
           count(*) FILTER (WHERE dataset <> 'coachings' AND upper(trim(mode)) = 'POST EVENT') AS post_event,
           count(*) FILTER (WHERE dataset <> 'coachings' AND upper(trim(mode)) IN ('REAL TIME', 'REALTIME')) AS real_time
    FROM facts WHERE week_key IS NOT NULL AND trim(person_id) <> ''
    GROUP BY week_key, trim(person_id)
)
