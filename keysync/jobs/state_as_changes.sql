SELECT run_id, entity, key, description_left, description_right, fields FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.run_id, entity, key ORDER BY compared_at DESC, state_id DESC) AS rn
    FROM sync_state s JOIN sync_run r ON s.run_id = r.run_id WHERE r.status = 'committed')
WHERE rn = 1
