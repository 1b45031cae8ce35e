SELECT t.department, t.rank, t.person_id, t.block, t.name, t.layer, t.total_ach, t.inspection_plan, t.inspection_actual, t.inspection_ach, t.hazard_plan, t.hazard_actual, t.hazard_ach, t.flagged_plan, t.flagged_actual, t.flagged_ach, t.oak_plan, t.oak_actual, t.oak_ach, t.observation_plan, t.observation_actual, t.observation_ach, t.coaching_plan, t.coaching_actual, t.coaching_ach, t.post_event_plan, t.post_event_actual, t.post_event_ach, t.real_time_plan, t.real_time_actual, t.real_time_ach, caps.title, caps.caption
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY department ORDER BY layer_num ASC, total_ach DESC NULLS LAST, name ASC NULLS LAST, person_id ASC, block ASC) AS INTEGER) AS rank
      FROM card WHERE coalesce(inspection_plan, 0) <> 0 AND department IS NOT NULL) t
JOIN caps USING (department) WHERE t.rank <= 30
