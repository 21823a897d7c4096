SELECT 'S01' AS siteid, 'S01MAT' AS defid, 'ASSET' AS objtype, i.item_no AS code, i.description,
       i.description_2 AS description2, i.no_2 AS code2, i.base_uom AS uom, i.item_category AS category,
       i.product_group AS tpmat, i.brand_code AS brand, i.collection AS family, i.season, i.item_status AS prstatus,
       i.purch_uom AS purchaseuom, i.vendor_no AS supplier, coalesce(m.model_no, '') AS numeromod, '' AS dropped, i.read_seq
FROM erp_item i LEFT JOIN erp_model m ON i.model_no = m.model_no
WHERE i.item_category IN {material_categories}
