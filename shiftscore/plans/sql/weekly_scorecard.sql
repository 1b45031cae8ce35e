SELECT person_id, name, department, layer, job_title, total_ach, inspection_plan, inspection_actual, inspection_ach, hazard_plan, hazard_actual, hazard_ach, flagged_plan, flagged_actual, flagged_ach, oak_plan, oak_actual, oak_ach, observation_plan, observation_actual, observation_ach, coaching_plan, coaching_actual, coaching_ach, week_key, block, post_event_plan, post_event_actual, post_event_ach, real_time_plan, real_time_actual, real_time_ach
FROM card
