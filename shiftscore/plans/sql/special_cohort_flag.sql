SELECT week_start, block, person_id, layer_num, department,
       coalesce((layer_num = 1 AND upper(coalesce(department, '')) LIKE '%OPERATION%')
                OR (layer_num = 3 AND upper(coalesce(department, '')) LIKE '%HSE%'
                    AND right(person_id, 1) IN ('0', '2', '4', '6', '8')), false) AS is_special
FROM (SELECT *, TRY_CAST(nullif(regexp_replace(layer, '[^0-9]', '', 'g'), '') AS INTEGER) AS layer_num FROM roster) r WHERE layer_num BETWEEN 1 AND 4
