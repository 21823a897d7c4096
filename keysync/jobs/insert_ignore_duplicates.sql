SELECT code, description, 'target' AS source FROM erp_lookup WHERE table_name = 'Brand'
UNION ALL
SELECT code, arg_min_null(description, ordinal), 'inserted' FROM (
    SELECT rec->>'code' AS code, rec->>'description' AS description, ordinal FROM {api_record} WHERE entity = 'CL') r
WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM erp_lookup WHERE table_name = 'Brand' AND code IS NOT NULL)
GROUP BY code
