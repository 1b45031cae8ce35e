SELECT person_id, block, 'inspection_ach' AS column_name, inspection_ach AS score, CASE WHEN inspection_ach >= 100 THEN '#4CAF50' WHEN inspection_ach >= 75 THEN '#FFC107' WHEN inspection_ach IS NOT NULL THEN '#F44336' END AS band FROM card
UNION ALL SELECT person_id, block, 'hazard_ach' AS column_name, hazard_ach AS score, CASE WHEN hazard_ach >= 100 THEN '#4CAF50' WHEN hazard_ach >= 75 THEN '#FFC107' WHEN hazard_ach IS NOT NULL THEN '#F44336' END AS band FROM card
UNION ALL SELECT person_id, block, 'flagged_ach' AS column_name, flagged_ach AS score, CASE WHEN flagged_ach >= 100 THEN '#4CAF50' WHEN flagged_ach >= 75 THEN '#FFC107' WHEN flagged_ach IS NOT NULL THEN '#F44336' END AS band FROM card
UNION ALL SELECT person_id, block, 'oak_ach' AS column_name, oak_ach AS score, CASE WHEN oak_ach >= 100 THEN '#4CAF50' WHEN oak_ach >= 75 THEN '#FFC107' WHEN oak_ach IS NOT NULL THEN '#F44336' END AS band FROM card
UNION ALL SELECT person_id, block, 'observation_ach' AS column_name, observation_ach AS score, CASE WHEN observation_ach >= 100 THEN '#4CAF50' WHEN observation_ach >= 75 THEN '#FFC107' WHEN observation_ach IS NOT NULL THEN '#F44336' END AS band FROM card
UNION ALL SELECT person_id, block, 'coaching_ach' AS column_name, coaching_ach AS score, CASE WHEN coaching_ach >= 100 THEN '#4CAF50' WHEN coaching_ach >= 75 THEN '#FFC107' WHEN coaching_ach IS NOT NULL THEN '#F44336' END AS band FROM card
UNION ALL SELECT person_id, block, 'post_event_ach' AS column_name, post_event_ach AS score, CASE WHEN post_event_ach >= 100 THEN '#4CAF50' WHEN post_event_ach >= 75 THEN '#FFC107' WHEN post_event_ach IS NOT NULL THEN '#F44336' END AS band FROM card
UNION ALL SELECT person_id, block, 'real_time_ach' AS column_name, real_time_ach AS score, CASE WHEN real_time_ach >= 100 THEN '#4CAF50' WHEN real_time_ach >= 75 THEN '#FFC107' WHEN real_time_ach IS NOT NULL THEN '#F44336' END AS band FROM card
UNION ALL SELECT person_id, block, 'total_ach' AS column_name, total_ach AS score, CASE WHEN total_ach >= 100 THEN '#4CAF50' WHEN total_ach >= 75 THEN '#FFC107' WHEN total_ach IS NOT NULL THEN '#F44336' END AS band FROM card
