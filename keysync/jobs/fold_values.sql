SELECT description, {fold(description)} AS folded FROM (SELECT DISTINCT description FROM erp_item)
