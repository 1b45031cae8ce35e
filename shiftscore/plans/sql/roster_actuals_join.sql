SELECT person_id, block, inspection_actual, hazard_actual, flagged_actual, oak_actual, observation_actual, coaching_actual, post_event_actual, real_time_actual FROM card
