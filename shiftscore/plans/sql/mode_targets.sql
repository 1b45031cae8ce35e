SELECT person_id, block, layer_num, post_event_plan, real_time_plan FROM card
