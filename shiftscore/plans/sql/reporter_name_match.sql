WITH reported AS (
    SELECT upper(trim(regexp_replace(reporter, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS reporter, count(*) AS n_findings FROM facts WHERE dataset = 'findings' GROUP BY 1
),
rostered AS (SELECT DISTINCT person_id, upper(trim(regexp_replace(name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS name FROM roster)
SELECT reporter, person_id, arg_min(name, (levenshtein(reporter, name), name)) AS name,
       CAST(min(levenshtein(reporter, name)) AS INTEGER) AS edits, any_value(n_findings) AS n_findings
FROM reported, rostered WHERE reporter <> '' AND name <> '' AND levenshtein(reporter, name) <= 2
GROUP BY reporter, person_id
