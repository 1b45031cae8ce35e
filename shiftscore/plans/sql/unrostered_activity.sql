WITH people AS (SELECT DISTINCT strftime(week_start, '%G-W%V') AS week_key, person_id FROM roster),
weeks AS (SELECT DISTINCT week_key FROM people),
x AS (
    SELECT f.dataset, f.week_key, trim(f.person_id) AS person_id FROM facts f
    WHERE f.week_key IS NOT NULL AND trim(f.person_id) <> ''
      AND f.week_key IN (SELECT week_key FROM weeks)
      AND NOT EXISTS (SELECT 1 FROM people p WHERE p.week_key = f.week_key AND p.person_id = trim(f.person_id))
)
SELECT week_key, person_id, count(*) FILTER (WHERE dataset = 'findings') AS n_findings,
       count(*) FILTER (WHERE dataset = 'observations') AS n_observations,
       count(*) FILTER (WHERE dataset = 'coachings') AS n_coachings,
       count(*) FILTER (WHERE dataset = 'oak') AS n_oak
FROM x GROUP BY week_key, person_id
