SELECT f.week_key, trim(f.person_id) AS person_id, count(*) AS n_watch,
       count(*) FILTER (WHERE upper(trim(w.status)) = 'OVERDUE') AS n_overdue,
       count(*) FILTER (WHERE upper(trim(w.status)) <> 'OVERDUE') AS n_due_soon
FROM watch w JOIN facts f ON f.dataset = 'findings' AND f.record_key = w.task_id
GROUP BY f.week_key, trim(f.person_id)
