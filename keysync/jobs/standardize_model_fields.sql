SELECT read_seq, replace(item_no, ' ', '§') AS code,
       {fold(substr(coalesce(base_uom, ''), 1, 2))} AS uom,
       {fold(substr(coalesce(item_category, ''), 1, 2))} AS category,
       {fold(substr(CASE item_category WHEN 'PF' THEN coalesce(product_group, '') WHEN 'KP' THEN '1' || coalesce(product_group, '')
                          WHEN 'SL' THEN '2' || coalesce(product_group, '') WHEN 'SL_K' THEN '3' || coalesce(product_group, '') END, 1, 2))} AS subcategory,
       {fold(brand_code)} AS brand, {fold(season)} AS season, {fold(no_2)} AS code2,
       {fold(CAST(ext_item_id AS VARCHAR))} AS ext_id,
       regexp_replace({fold(collection)}, '[^0-9]', '', 'g') AS family,
       coalesce(regexp_extract({fold(item_status)}, '[^ ]+'), '') AS prstatus
FROM (SELECT DISTINCT * FROM erp_item WHERE item_category IN ('PF', 'KP', 'SL', 'SL_K'))
