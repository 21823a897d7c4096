SELECT {key(item_no)} AS key, count(DISTINCT read_seq) AS rows, count(DISTINCT item_no) AS variants,
       arg_max_null(item_no, read_seq) AS kept_item_no, count(DISTINCT {fold(description)}) > 1 AS conflicting
FROM erp_item WHERE item_category IN {material_categories} GROUP BY 1 HAVING count(DISTINCT read_seq) >= 2
