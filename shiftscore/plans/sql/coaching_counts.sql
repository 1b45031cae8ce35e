SELECT week_key, trim(person_id) AS person_id, count(*) AS n FROM facts WHERE week_key IS NOT NULL AND trim(person_id) <> '' AND dataset = 'coachings' GROUP BY week_key, trim(person_id)
