SELECT task_id, status, owner, created_text, due_text, time_to_due, reporter, reporter_company, description, photo, rank FROM watch
