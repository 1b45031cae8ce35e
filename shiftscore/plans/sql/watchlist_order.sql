SELECT task_id, time_to_due, rank FROM watch
