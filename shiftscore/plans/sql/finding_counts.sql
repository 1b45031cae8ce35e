SELECT week_key, trim(person_id) AS person_id,
       count(*) FILTER (WHERE upper(trim(source)) = 'INSPEKSI') AS inspection,
       count(*) FILTER (WHERE upper(trim(source)) = 'HAZARD') AS hazard,
       count(*) FILTER (WHERE flagged) AS flagged
FROM facts WHERE week_key IS NOT NULL AND trim(person_id) <> '' AND dataset = 'findings' GROUP BY week_key, trim(person_id)
