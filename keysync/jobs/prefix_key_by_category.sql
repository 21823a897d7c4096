SELECT parent_code, code,
       CASE parent_code WHEN 'PF' THEN coalesce(code, '') WHEN 'KP' THEN '1' || coalesce(code, '')
                        WHEN 'SL' THEN '2' || coalesce(code, '') WHEN 'SL_K' THEN '3' || coalesce(code, '') END AS key
FROM erp_lookup WHERE table_name = 'Product Group'
