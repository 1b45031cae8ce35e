SELECT dataset, record_key, week_key, trim(person_id) AS person_id, upper(trim(mode)) AS mode FROM facts WHERE dataset IN ('findings', 'observations', 'oak')
