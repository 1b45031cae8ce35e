-- Exact numbers of people; the job estimates them.
SELECT concat_ws('+', CASE WHEN grouping(week_key) = 0 THEN 'week_key' END, CASE WHEN grouping(block) = 0 THEN 'block' END,
                 CASE WHEN grouping(department) = 0 THEN 'department' END, CASE WHEN grouping(layer) = 0 THEN 'layer' END) AS grouped_by,
       week_key, block, department, layer, count(*) AS n_activities,
       CAST(count(DISTINCT person_id) FILTER (WHERE person_id <> '') AS DOUBLE) AS approx_people
FROM as_of WHERE week_key IS NOT NULL GROUP BY CUBE (week_key, block, department, layer)
