-- The overdue watchlist with its rank.
aged AS (
    SELECT *, CASE WHEN upper(trim(status)) = 'PROGRESS' AND due IS NOT NULL
                   THEN CAST(due AS TIMESTAMP) - TIMESTAMP '2025-01-15 12:00:00' END AS time_to_due
    FROM (SELECT *, CASE WHEN regexp_matches(regexp_replace(due_text, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$')
                         THEN TRY_CAST(try_strptime(lower(regexp_replace(due_text, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '%d-%b-%Y') AS DATE) END AS due
          FROM facts WHERE dataset = 'findings') f
),
kept AS (
    SELECT * FROM aged
    WHERE trim(owner_company) = 'Main Pit Contractor'
      AND (upper(trim(status)) = 'OVERDUE'
           OR (upper(trim(status)) = 'PROGRESS' AND time_to_due IS NOT NULL
               AND time_to_due < INTERVAL 20 DAY))
),
watch AS (
SELECT record_key AS task_id, status, owner, created_text, due_text, time_to_due, reporter,
       reporter_company, description, photo,
       CAST(row_number() OVER (ORDER BY time_to_due ASC NULLS LAST, record_key ASC) AS INTEGER) AS rank
FROM kept
)
