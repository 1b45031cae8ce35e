SELECT week_key, person_id, inspection, hazard, flagged, oak, observation, coaching, post_event, real_time FROM counts
