SELECT brand,
       CASE WHEN regexp_matches(brand, '(?s)\((.*?)\)') THEN regexp_extract(brand, '(?s)\((.*?)\)', 1) ELSE brand END AS code
FROM (SELECT DISTINCT rec->>'brand' AS brand FROM {api_record} WHERE entity = 'MOD')
