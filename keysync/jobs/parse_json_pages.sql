SELECT entity, ordinal, rec->>'code' AS code, rec->>'description' AS description, rec->>'description2' AS description2,
       rec->>'code2' AS code2, rec->>'uom' AS uom, rec->>'category' AS category, rec->>'brand' AS brand,
       rec->>'purchaseuom' AS purchaseuom, rec->>'dropped' AS dropped, rec->>'ext_id' AS ext_id
FROM {api_record} WHERE entity = 'MAT'
