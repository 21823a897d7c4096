-- A record's values at each read that says something about it; NULL where a whole read lacks it.
WITH good AS MATERIALIZED (
    WITH plm_page AS (SELECT * FROM plm_day_page)
    SELECT fetched_at::date AS day, entity, skip, max(CASE WHEN records IS NOT NULL THEN fetch_id END) AS fetch_id
    FROM {page_fetch} GROUP BY ALL),
reads AS (SELECT day, entity, count(*) = count(fetch_id) AS whole FROM good GROUP BY ALL),
rows AS MATERIALIZED (
    SELECT day, entity, skip, unnest(from_json(body, '["JSON"]')) AS rec, generate_subscripts(from_json(body, '["JSON"]'), 1) AS pos
    FROM good JOIN (SELECT fetch_id, body FROM plm_day_page) USING (fetch_id)),
held AS MATERIALIZED (
    SELECT day, entity, {key(rec->>'code')} AS key, rec->>'description' AS description,
           list_sort(list_filter(list_transform(json_keys(rec), lambda k: {'k': k, 'v': rec->>k}), lambda e: e.v IS NOT NULL)) AS v
    FROM rows
    QUALIFY row_number() OVER (PARTITION BY day, entity, {key(rec->>'code')} ORDER BY skip DESC, pos DESC) = 1),
seen AS (
    SELECT k.entity, k.key, r.day, h.v, h.description
    FROM (SELECT DISTINCT entity, key FROM held) k JOIN reads r USING (entity)
    LEFT JOIN held h ON h.day = r.day AND h.entity = k.entity AND h.key = k.key
    WHERE h.key IS NOT NULL OR r.whole),
turns AS (SELECT * FROM seen QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY entity, key ORDER BY day))
SELECT entity, key, description, day, ends
FROM (SELECT *, lead(day) OVER (PARTITION BY entity, key ORDER BY day) AS ends FROM turns) WHERE v IS NOT NULL
