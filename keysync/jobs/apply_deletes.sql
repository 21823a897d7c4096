WITH l AS (SELECT * FROM {mat_left}), r AS (SELECT * FROM {api_last(MAT)}),
a AS (
    SELECT coalesce(l.key, r.key) AS key, l.key IS NOT NULL AS in_left, r.key IS NOT NULL AS in_right,
           l.item_no AS left_code, r.rec->>'code' AS right_code,
           l.description AS left_description, r.rec->>'description' AS right_description,
           l.base_uom, l.brand_code, l.item_category, l.description_2, l.purch_uom, l.no_2, r.rec
    FROM l FULL JOIN r ON l.key = r.key)
, p AS (SELECT * FROM {prev(MAT)}),
h AS (
    SELECT a.*, p.key IS NOT NULL AS seen,
           p.key IS NOT NULL AND p.description_left IS NOT NULL AND p.description_left NOT IN ('', '0')
               AND p.description_right IS NOT NULL AND p.description_right NOT IN ('', '0') AS paired,
           p.description_left AS prev_description_left, p.description_right AS prev_description_right
    FROM a LEFT JOIN p ON a.key = p.key)
, gone AS (SELECT key FROM h WHERE in_left AND NOT in_right AND paired AND NOT (trim(h.left_description, chr(32) || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) IS NULL OR trim(h.left_description, chr(32) || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) IN ('', '0')))
SELECT read_seq, item_no FROM erp_item
WHERE NOT (coalesce(item_category IN {material_categories}, false) AND {key(item_no)} IN (SELECT key FROM gone))
