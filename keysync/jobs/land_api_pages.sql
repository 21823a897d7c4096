SELECT ordinal, rec->>'siteid' AS siteid, rec->>'defid' AS defid, rec->>'objtype' AS objtype,
       rec->>'code' AS code, rec->>'description' AS description
FROM {api_record} WHERE entity = 'SUP'
