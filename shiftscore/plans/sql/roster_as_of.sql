SELECT dataset, record_key, person_id, event_ts, block, department, layer, fetched_at FROM as_of
