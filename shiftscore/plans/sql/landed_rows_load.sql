SELECT dataset, record_key, person_id, event_ts, week_key, mode, source, subcategory, status,
       due_text, owner_company, flagged, source_file
FROM facts
