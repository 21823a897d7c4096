WITH l AS (SELECT * FROM {mat_left}), r AS (SELECT * FROM {api_last(MAT)}),
a AS (
    SELECT coalesce(l.key, r.key) AS key, l.key IS NOT NULL AS in_left, r.key IS NOT NULL AS in_right,
           l.item_no AS left_code, r.rec->>'code' AS right_code,
           l.description AS left_description, r.rec->>'description' AS right_description,
           l.base_uom, l.brand_code, l.item_category, l.description_2, l.purch_uom, l.no_2, r.rec
    FROM l FULL JOIN r ON l.key = r.key)
, f AS (
    SELECT key, 'uom' AS field, {fold(substr(coalesce(base_uom, ''), 1, 2))} AS "left", {fold(substr(coalesce(rec->>'uom', ''), 1, 2))} AS "right" FROM a WHERE in_left AND in_right
    UNION ALL SELECT key, 'brand', {fold(substr(coalesce(brand_code, ''), 1, 2))}, {fold(substr(coalesce(rec->>'brand', ''), 1, 2))} FROM a WHERE in_left AND in_right
    UNION ALL SELECT key, 'category', {fold(substr(coalesce(item_category, ''), 1, 2))}, {fold(substr(coalesce(rec->>'category', ''), 1, 2))} FROM a WHERE in_left AND in_right
    UNION ALL SELECT key, 'description2', {fold(description_2)}, {fold(rec->>'description2')} FROM a WHERE in_left AND in_right
    UNION ALL SELECT key, 'purchaseuom', {fold(substr(coalesce(purch_uom, ''), 1, 2))}, {fold(substr(coalesce(rec->>'purchaseuom', ''), 1, 2))} FROM a WHERE in_left AND in_right
    UNION ALL SELECT key, 'code2', {fold(no_2)}, {fold(rec->>'code2')} FROM a WHERE in_left AND in_right)
SELECT key, field, "left", "right", "left" = "right" AS equal FROM f
