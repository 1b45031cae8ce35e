WITH r AS (SELECT *, strftime(week_start, '%G-W%V') AS wk, TRY_CAST(nullif(regexp_replace(layer, '[^0-9]', '', 'g'), '') AS INTEGER) AS layer_num FROM roster),
active AS (SELECT DISTINCT week_key, trim(person_id) AS person_id FROM facts WHERE week_key IS NOT NULL AND trim(person_id) <> ''),
multi AS (SELECT week_start, person_id FROM roster GROUP BY week_start, person_id HAVING count(DISTINCT block) > 1)
SELECT r.week_start, r.block, count(*) AS n_people,
       count(*) FILTER (WHERE layer_num BETWEEN 1 AND 4) AS n_scored,
       count(*) FILTER (WHERE layer_num BETWEEN 1 AND 4 AND 7 - absent_days <= 4) AS n_gated,
       count(*) FILTER (WHERE layer_num BETWEEN 1 AND 4 AND NOT EXISTS (
           SELECT 1 FROM active a WHERE a.week_key = r.wk AND a.person_id = r.person_id)) AS n_idle,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM multi m WHERE m.week_start = r.week_start AND m.person_id = r.person_id)) AS n_multi_block
FROM r GROUP BY r.week_start, r.block
