SELECT run_id, entity, key, description_left, description_right, fields, compared_at FROM (
    SELECT s.*, row_number() OVER (PARTITION BY entity, key ORDER BY compared_at DESC, state_id DESC) AS rn
    FROM {prev_state} s) WHERE rn = 1
