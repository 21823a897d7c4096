SELECT subcategory, coalesce(nullif(regexp_extract(subcategory, '[0-9]+'), ''), subcategory) AS number
FROM (SELECT DISTINCT rec->>'subcategory' AS subcategory FROM {api_record} WHERE entity = 'MOD')
