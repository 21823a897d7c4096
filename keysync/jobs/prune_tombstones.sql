SELECT t.ledger_id, t.entity, t.code, t.description FROM tombstone t
WHERE EXISTS (SELECT 1 FROM {api_record} r WHERE r.entity = t.entity AND {key(r.rec->>'code')} = {key(t.code)})
