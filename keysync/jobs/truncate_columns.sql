SELECT DISTINCT read_seq, substr(base_uom, 1, 2) AS uom, substr(purch_uom, 1, 2) AS purchaseuom,
       substr(brand_code, 1, 2) AS brand, substr(item_category, 1, 2) AS category
FROM erp_item
