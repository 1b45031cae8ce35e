SELECT person_id, block, 'inspection' AS indicator, inspection_plan AS plan, inspection_actual AS actual, inspection_ach AS ach FROM card
UNION ALL SELECT person_id, block, 'hazard' AS indicator, hazard_plan AS plan, hazard_actual AS actual, hazard_ach AS ach FROM card
UNION ALL SELECT person_id, block, 'flagged' AS indicator, flagged_plan AS plan, flagged_actual AS actual, flagged_ach AS ach FROM card
UNION ALL SELECT person_id, block, 'oak' AS indicator, oak_plan AS plan, oak_actual AS actual, oak_ach AS ach FROM card
UNION ALL SELECT person_id, block, 'observation' AS indicator, observation_plan AS plan, observation_actual AS actual, observation_ach AS ach FROM card
UNION ALL SELECT person_id, block, 'coaching' AS indicator, coaching_plan AS plan, coaching_actual AS actual, coaching_ach AS ach FROM card
UNION ALL SELECT person_id, block, 'post_event' AS indicator, post_event_plan AS plan, post_event_actual AS actual, post_event_ach AS ach FROM card
UNION ALL SELECT person_id, block, 'real_time' AS indicator, real_time_plan AS plan, real_time_actual AS actual, real_time_ach AS ach FROM card
