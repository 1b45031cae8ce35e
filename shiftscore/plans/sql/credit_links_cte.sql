-- Who observes or coaches whom, one row per fact (DuckDB dialect).
credit_links AS (
    SELECT week_key, trim(person_id, ' ') AS a, trim(coalesce(observee_id, coachee_id), ' ') AS b
    FROM facts
    WHERE trim(person_id, ' ') <> '' AND trim(coalesce(observee_id, coachee_id), ' ') <> ''
      AND trim(person_id, ' ') <> trim(coalesce(observee_id, coachee_id), ' ')
)
