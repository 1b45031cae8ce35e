SELECT block, fetched_at, tab, row_ord, v[1] AS person_id FROM named
