SELECT 'MC' AS entity, code, description FROM erp_lookup WHERE table_name = 'Item Category' AND code <> 'PF'
UNION ALL
SELECT 'PC' AS entity, code, description FROM erp_lookup WHERE table_name = 'Item Category' AND code IN ('PF', 'KP', 'SL', 'SL_K')
