SELECT 'Unit of Measure' AS table_name, rec->>'code' AS code, rec->>'description' AS description,
       CAST(NULL AS VARCHAR) AS parent_code, rec->>'attrc02' AS ext_code, CAST(NULL AS INTEGER) AS enabled,
       CAST(NULL AS TIMESTAMP) AS modified_at
FROM {api_last(UM)}
