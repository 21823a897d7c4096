SELECT collection, regexp_replace(coalesce(collection, ''), '[^0-9]', '', 'g') AS digits FROM (SELECT DISTINCT collection FROM erp_item)
