SELECT rec->>'code' AS item_no, rec->>'description' AS description, rec->>'description2' AS description_2,
       rec->>'code2' AS no_2, rec->>'uom' AS base_uom, rec->>'purchaseuom' AS purch_uom, rec->>'category' AS item_category,
       CAST(NULL AS VARCHAR) AS product_group, rec->>'brand' AS brand_code, rec->>'family' AS collection, rec->>'season' AS season,
       CAST(NULL AS VARCHAR) AS gender, rec->>'prstatus' AS item_status, rec->>'supplier' AS vendor_no,
       rec->>'model_code' AS model_no, TRY_CAST(rec->>'ext_id' AS BIGINT) AS ext_item_id,
       CAST(NULL AS TIMESTAMP) AS modified_at, CAST(NULL AS BIGINT) AS read_seq
FROM {api_record} WHERE entity = 'MAT'
