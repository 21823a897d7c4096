WITH prev AS (SELECT max(run_id) AS run_id FROM sync_run WHERE status = 'committed'),
st AS (SELECT s.*, r.run_id IS NOT NULL AS ok FROM sync_state s LEFT JOIN (SELECT run_id FROM sync_run WHERE status = 'committed') r USING (run_id))
SELECT entity, (SELECT run_id FROM prev) AS prev_run_id,
       count(DISTINCT key) FILTER (WHERE run_id = (SELECT run_id FROM prev)) AS prev_keys,
       count(*) FILTER (WHERE NOT ok) AS ignored_rows,
       coalesce(bool_or(NOT ok AND run_id > coalesce((SELECT run_id FROM prev), -1)), false) AS newer_ignored
FROM st GROUP BY entity
