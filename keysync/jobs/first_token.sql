SELECT item_status, coalesce(regexp_extract(item_status, '[^ ]+'), '') AS token FROM (SELECT DISTINCT item_status FROM erp_item)
