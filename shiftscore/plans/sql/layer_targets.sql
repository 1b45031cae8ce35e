SELECT person_id, block, layer_num, oak_plan, observation_plan, coaching_plan FROM card
