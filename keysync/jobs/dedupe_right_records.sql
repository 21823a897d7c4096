SELECT {key(rec->>'code')} AS key, arg_max_null(rec->>'code', ordinal) AS code,
       arg_max_null(rec->>'description', ordinal) AS description, max(ordinal) AS ordinal, count(*) AS records
FROM {api_record} WHERE entity = 'MAT' GROUP BY 1
