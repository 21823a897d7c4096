WITH l AS (SELECT * FROM {mat_left}), r AS (SELECT * FROM {api_last(MAT)}),
a AS (
    SELECT coalesce(l.key, r.key) AS key, l.key IS NOT NULL AS in_left, r.key IS NOT NULL AS in_right,
           l.item_no AS left_code, r.rec->>'code' AS right_code,
           l.description AS left_description, r.rec->>'description' AS right_description,
           l.base_uom, l.brand_code, l.item_category, l.description_2, l.purch_uom, l.no_2, r.rec
    FROM l FULL JOIN r ON l.key = r.key)
SELECT key, in_left, in_right, left_code, right_code, left_description, right_description FROM a
