SELECT coalesce(replace(item_no, ' ', '§'), '') AS code,
       coalesce(CASE WHEN description = '' THEN item_no ELSE description END, '') AS description,
       coalesce(no_2, '') AS code2, coalesce(base_uom, '') AS uom, coalesce(item_category, '') AS category,
       coalesce(CASE item_category WHEN 'PF' THEN coalesce(product_group, '') WHEN 'KP' THEN '1' || coalesce(product_group, '')
                WHEN 'SL' THEN '2' || coalesce(product_group, '') WHEN 'SL_K' THEN '3' || coalesce(product_group, '') END, '') AS subcategory,
       coalesce(CASE WHEN regexp_matches(brand_code, '(?s)\((.*?)\)') THEN regexp_extract(brand_code, '(?s)\((.*?)\)', 1) ELSE brand_code END, '') AS brand,
       coalesce(collection, '') AS family, coalesce(season, '') AS season, coalesce(item_status, '') AS prstatus,
       coalesce(CAST(ext_item_id AS VARCHAR), '') AS ext_id,
       item_no IS NOT NULL AND description IS NOT NULL AS valid
FROM (SELECT * FROM (
    SELECT i.*, row_number() OVER (PARTITION BY {key(item_no)} ORDER BY read_seq DESC) AS rn
    FROM erp_item i WHERE item_category IN ('PF', 'KP', 'SL', 'SL_K')) WHERE rn = 1)
