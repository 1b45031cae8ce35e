WITH findings_k AS (SELECT *, CASE WHEN regexp_replace(regexp_replace(task_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('', 'nan') THEN NULL ELSE regexp_replace(regexp_replace(task_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') END AS k FROM finding_rows),
findings_stats AS (
    SELECT 'findings' AS dataset, k AS record_key, sum(n) AS n_rows, count(*) AS n_members, max(n) AS max_in_member
    FROM (SELECT k, archive, member, count(*) AS n FROM findings_k WHERE k IS NOT NULL GROUP BY k, archive, member) m
    GROUP BY k
),
findings_versions AS (
    SELECT k AS record_key, count(*) AS n_versions
    FROM (SELECT DISTINCT k, task_id, person_id, reporter, reporter_company, source, subcategory, mode, status, due_text, owner_company, owner, created_text, description, photo, year, month, day, hour, minute FROM findings_k WHERE k IS NOT NULL) v GROUP BY k
),
observations_k AS (SELECT *, CASE WHEN regexp_replace(regexp_replace(record_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('', 'nan') THEN NULL ELSE regexp_replace(regexp_replace(record_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') END AS k FROM observation_rows),
observations_stats AS (
    SELECT 'observations' AS dataset, k AS record_key, sum(n) AS n_rows, count(*) AS n_members, max(n) AS max_in_member
    FROM (SELECT k, archive, member, count(*) AS n FROM observations_k WHERE k IS NOT NULL GROUP BY k, archive, member) m
    GROUP BY k
),
observations_versions AS (
    SELECT k AS record_key, count(*) AS n_versions
    FROM (SELECT DISTINCT k, record_id, person_id, mode, area, note, year, month, day, hour, minute FROM observations_k WHERE k IS NOT NULL) v GROUP BY k
),
coachings_k AS (SELECT *, CASE WHEN regexp_replace(regexp_replace(record_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('', 'nan') THEN NULL ELSE regexp_replace(regexp_replace(record_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') END AS k FROM coaching_rows),
coachings_stats AS (
    SELECT 'coachings' AS dataset, k AS record_key, sum(n) AS n_rows, count(*) AS n_members, max(n) AS max_in_member
    FROM (SELECT k, archive, member, count(*) AS n FROM coachings_k WHERE k IS NOT NULL GROUP BY k, archive, member) m
    GROUP BY k
),
coachings_versions AS (
    SELECT k AS record_key, count(*) AS n_versions
    FROM (SELECT DISTINCT k, record_id, person_id, coachee_id, topic, year, month, day, hour, minute FROM coachings_k WHERE k IS NOT NULL) v GROUP BY k
),
oak_k AS (SELECT *, CASE WHEN regexp_replace(regexp_replace(record_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('', 'nan') THEN NULL ELSE regexp_replace(regexp_replace(record_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') END AS k FROM oak_rows),
oak_stats AS (
    SELECT 'oak' AS dataset, k AS record_key, sum(n) AS n_rows, count(*) AS n_members, max(n) AS max_in_member
    FROM (SELECT k, archive, member, count(*) AS n FROM oak_k WHERE k IS NOT NULL GROUP BY k, archive, member) m
    GROUP BY k
),
oak_versions AS (
    SELECT k AS record_key, count(*) AS n_versions
    FROM (SELECT DISTINCT k, record_id, person_id, role, mode, observee_id, area, year, month, day, hour, minute FROM oak_k WHERE k IS NOT NULL) v GROUP BY k
)
SELECT s.dataset, s.record_key, CAST(s.n_rows AS BIGINT) AS n_rows, s.n_members, s.max_in_member, v.n_versions FROM findings_stats s JOIN findings_versions v USING (record_key) WHERE s.n_rows > 1
UNION ALL SELECT s.dataset, s.record_key, CAST(s.n_rows AS BIGINT) AS n_rows, s.n_members, s.max_in_member, v.n_versions FROM observations_stats s JOIN observations_versions v USING (record_key) WHERE s.n_rows > 1
UNION ALL SELECT s.dataset, s.record_key, CAST(s.n_rows AS BIGINT) AS n_rows, s.n_members, s.max_in_member, v.n_versions FROM coachings_stats s JOIN coachings_versions v USING (record_key) WHERE s.n_rows > 1
UNION ALL SELECT s.dataset, s.record_key, CAST(s.n_rows AS BIGINT) AS n_rows, s.n_members, s.max_in_member, v.n_versions FROM oak_stats s JOIN oak_versions v USING (record_key) WHERE s.n_rows > 1
