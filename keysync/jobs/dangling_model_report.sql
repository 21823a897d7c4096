SELECT model_no, count(DISTINCT read_seq) AS items FROM erp_item
WHERE model_no IS NOT NULL AND model_no <> '' AND model_no NOT IN (SELECT model_no FROM erp_model)
GROUP BY 1
