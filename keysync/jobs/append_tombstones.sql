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
, new AS (SELECT 'MAT' AS entity, right_code AS code, right_description AS description
                  FROM h WHERE in_right AND NOT in_left AND paired),
old AS (SELECT entity, code, arg_min_null(description, ledger_id) AS description FROM tombstone GROUP BY entity, code)
SELECT entity, code, coalesce(description, 'No description') AS description FROM old
UNION ALL
SELECT n.entity, n.code, coalesce(n.description, 'No description') FROM new n
WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.entity = n.entity AND o.code = n.code)
