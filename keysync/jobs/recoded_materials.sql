WITH r AS MATERIALIZED (
    WITH plm_page AS (
        SELECT * FROM plm_day_page
        WHERE fetched_at::date = (SELECT max(fetched_at::date) FROM plm_day_page WHERE entity = 'MAT'))
    SELECT key, rec->>'ext_id' AS id, rec->>'code' AS code, rec->>'description' AS description,
           count(*) OVER (PARTITION BY rec->>'ext_id') AS same
    FROM {api_last(MAT)}),
l AS MATERIALIZED (
    SELECT key, ext_item_id::varchar AS id, ext_item_id, item_no, description, count(*) OVER (PARTITION BY ext_item_id) AS same
    FROM {mat_left})
SELECT l.item_no, r.code, l.ext_item_id, l.description, r.description
FROM l JOIN r ON l.id = r.id AND l.same = 1 AND r.same = 1
WHERE l.key NOT IN (SELECT key FROM r) AND r.key NOT IN (SELECT key FROM l)
