SELECT person_id, block, 'inspection_ach' AS column_name, CAST(inspection_ach AS VARCHAR) || '%' AS text, CAST(inspection_ach AS DOUBLE) AS value FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'hazard_ach' AS column_name, CAST(hazard_ach AS VARCHAR) || '%' AS text, CAST(hazard_ach AS DOUBLE) AS value FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'flagged_ach' AS column_name, CAST(flagged_ach AS VARCHAR) || '%' AS text, CAST(flagged_ach AS DOUBLE) AS value FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'oak_ach' AS column_name, CAST(oak_ach AS VARCHAR) || '%' AS text, CAST(oak_ach AS DOUBLE) AS value FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'observation_ach' AS column_name, CAST(observation_ach AS VARCHAR) || '%' AS text, CAST(observation_ach AS DOUBLE) AS value FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'coaching_ach' AS column_name, CAST(coaching_ach AS VARCHAR) || '%' AS text, CAST(coaching_ach AS DOUBLE) AS value FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'post_event_ach' AS column_name, CAST(post_event_ach AS VARCHAR) || '%' AS text, CAST(post_event_ach AS DOUBLE) AS value FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'real_time_ach' AS column_name, CAST(real_time_ach AS VARCHAR) || '%' AS text, CAST(real_time_ach AS DOUBLE) AS value FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'total_ach' AS column_name, CAST(total_ach AS VARCHAR) || '%' AS text, CAST(total_ach AS DOUBLE) AS value FROM card WHERE coalesce(inspection_plan, 0) <> 0
