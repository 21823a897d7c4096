WITH day AS (SELECT min(fetched_at::date) AS first, max(fetched_at::date) AS last FROM plm_day_page WHERE entity = 'MAT'),
old AS (
    WITH plm_page AS (SELECT * FROM plm_day_page WHERE fetched_at::date = (SELECT first FROM day)) SELECT * FROM {api_last(MAT)}),
new AS (
    WITH plm_page AS (SELECT * FROM plm_day_page WHERE fetched_at::date = (SELECT last FROM day)) SELECT * FROM {api_last(MAT)}),
failed AS (
    WITH plm_page AS (SELECT * FROM plm_day_page WHERE fetched_at::date = (SELECT last FROM day))
    SELECT skip FROM {page_fetch} WHERE entity = 'MAT' GROUP BY skip HAVING count(records) = 0),
o AS (SELECT key, rec, {material_values} AS v FROM old),
n AS (SELECT key, rec, {material_values} AS v FROM new),
i AS (SELECT *, {key(item_no)} AS key, coalesce(item_category IN {material_categories}, false) AS own FROM erp_item)
SELECT item_no,
       CASE WHEN hit THEN v[1] ELSE description END, CASE WHEN hit THEN v[2] ELSE description_2 END,
       CASE WHEN hit THEN v[3] ELSE no_2 END, CASE WHEN hit THEN v[4] ELSE base_uom END,
       CASE WHEN hit THEN v[5] ELSE purch_uom END, CASE WHEN hit THEN v[6] ELSE item_category END,
       CASE WHEN hit THEN v[7] ELSE brand_code END
FROM (SELECT i.*, n.v, i.own AND o.key IS NOT NULL AND n.key IS NOT NULL AND o.v <> n.v AS hit,
             i.own AND o.key IS NOT NULL AND n.key IS NULL AND NOT EXISTS (SELECT * FROM failed) AS gone
      FROM i LEFT JOIN o ON i.key = o.key LEFT JOIN n ON i.key = n.key)
WHERE NOT gone
UNION ALL
SELECT rec->>'code', v[1], v[2], v[3], v[4], v[5], v[6], v[7] FROM n
WHERE key <> '' AND key NOT IN (SELECT key FROM o) AND key NOT IN (SELECT key FROM i)
