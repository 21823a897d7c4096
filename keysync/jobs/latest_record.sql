SELECT act_name, token_id, last_update, nullif(trim(note, ' '), '') AS token FROM (
    SELECT *, row_number() OVER (PARTITION BY act_name ORDER BY last_update DESC NULLS LAST, token_id DESC) AS rn
    FROM token_log) WHERE rn = 1
