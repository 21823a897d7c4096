SELECT {key(item_no)} AS key, arg_max_null(item_no, read_seq) AS item_no, arg_max_null(description, read_seq) AS description,
       max(read_seq) AS read_seq, count(DISTINCT read_seq) AS rows
FROM erp_item WHERE item_category IN {material_categories} GROUP BY 1
