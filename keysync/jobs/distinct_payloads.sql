SELECT coalesce(item_no, '') AS code, coalesce(description, '') AS description,
       coalesce(substr(base_uom, 1, 2), '') AS uom, count(*) AS copies
FROM erp_item WHERE item_category IN {material_categories} GROUP BY 1, 2, 3
