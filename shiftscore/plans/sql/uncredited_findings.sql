WITH people AS (
    SELECT DISTINCT strftime(week_start, '%G-W%V') AS week_key, person_id,
           upper(trim(regexp_replace(name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS name_key
    FROM roster
),
kept AS (
    SELECT record_key, week_key, person_id, reporter,
           upper(trim(regexp_replace(reporter, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS name_key
    FROM facts f
    WHERE dataset = 'findings' AND week_key IN (SELECT week_key FROM people)
      AND NOT EXISTS (SELECT 1 FROM people p WHERE p.week_key = f.week_key AND p.person_id = trim(f.person_id))
)
SELECT k.record_key, k.week_key, k.person_id, k.reporter, count(DISTINCT p.person_id) AS n_candidates,
       CASE WHEN count(DISTINCT p.person_id) = 1 THEN min(p.person_id) END AS suggested_id
FROM kept k LEFT JOIN people p ON p.week_key = k.week_key AND p.name_key = k.name_key AND k.name_key <> ''
GROUP BY k.record_key, k.week_key, k.person_id, k.reporter
