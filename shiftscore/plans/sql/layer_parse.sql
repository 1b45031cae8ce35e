SELECT week_start, block, person_id, layer, layer_num FROM (SELECT *, TRY_CAST(nullif(regexp_replace(layer, '[^0-9]', '', 'g'), '') AS INTEGER) AS layer_num FROM roster) r WHERE layer_num BETWEEN 1 AND 4
