SELECT 'NM' AS tblcode, '0' AS code, 'NO MODEL' AS description
UNION
SELECT 'NM', description, description FROM erp_model WHERE description IS NOT NULL
