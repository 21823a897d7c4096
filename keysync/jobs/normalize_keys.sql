SELECT DISTINCT item_no, {key(item_no)} AS key FROM erp_item
