SELECT dataset AS scope, record_key, person_id FROM facts WHERE week_key = (SELECT week_key FROM cfg)
UNION ALL
SELECT 'roster', block || '|' || person_id, person_id FROM roster WHERE week_start = (SELECT week_start FROM cfg)
