WITH runs AS (
    SELECT DISTINCT s.run_id FROM sync_state s JOIN sync_run r ON s.run_id = r.run_id AND r.status = 'committed'),
ids AS (SELECT run_id, row_number() OVER (ORDER BY run_id DESC) AS rk FROM runs),
v AS (SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.run_id, entity, key ORDER BY compared_at DESC, state_id DESC) AS rn
    FROM sync_state s) WHERE rn = 1),
n AS (SELECT * FROM v WHERE run_id = (SELECT run_id FROM ids WHERE rk = 1) AND (SELECT count(*) FROM ids) >= 2),
o AS (SELECT * FROM v WHERE run_id = (SELECT run_id FROM ids WHERE rk = 2))
SELECT coalesce(n.entity, o.entity) AS entity, coalesce(n.key, o.key) AS key,
       CASE WHEN o.key IS NULL THEN 'added' WHEN n.key IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM n FULL JOIN o ON n.entity = o.entity AND n.key = o.key
WHERE o.key IS NULL OR n.key IS NULL
   OR n.description_left IS DISTINCT FROM o.description_left OR n.description_right IS DISTINCT FROM o.description_right
