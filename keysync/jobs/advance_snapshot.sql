WITH l AS (SELECT * FROM {lookup_left(Brand)}), r AS (SELECT * FROM {api_last(CL)}),
a AS (
    SELECT coalesce(l.key, r.key) AS key, l.key IS NOT NULL AS in_left, r.key IS NOT NULL AS in_right,
           l.code AS left_code, r.rec->>'code' AS right_code, l.description AS left_description,
           r.rec->>'description' AS right_description, l.ext_code, r.rec->>'attrc02' AS right_attrc02_raw,
           {fold(l.ext_code)} AS left_f, {fold(r.rec->>'attrc02')} AS right_f
    FROM l FULL JOIN r ON l.key = r.key),
s AS (
    SELECT a.*, CASE WHEN in_left AND in_right THEN
                     CASE WHEN {fold(left_description)} = {fold(right_description)} AND left_f = right_f THEN 'match' ELSE 'mismatch' END
                WHEN in_left THEN 'left_only' ELSE 'right_only' END AS status
    FROM a WHERE NOT (in_left AND NOT in_right AND (trim(a.left_description, chr(32) || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) IS NULL OR trim(a.left_description, chr(32) || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) IN ('', '0')))),
p AS (SELECT * FROM {prev(CL)}),
h AS (
    SELECT s.*, p.key IS NOT NULL AS seen,
           p.key IS NOT NULL AND p.description_left IS NOT NULL AND p.description_left NOT IN ('', '0')
               AND p.description_right IS NOT NULL AND p.description_right NOT IN ('', '0') AS paired,
           p.description_left AS prev_left_description, p.description_right AS prev_right_description,
           list_filter(p.fields, lambda x: x.field = 'attrc02')[1]."left" AS prev_left_f,
           list_filter(p.fields, lambda x: x.field = 'attrc02')[1]."right" AS prev_right_f,
           prev_left_description IS NOT NULL AND prev_left_description <> coalesce(left_description, '') AS left_moved,
           prev_right_description IS NOT NULL AND prev_right_description <> coalesce(right_description, '') AS right_moved
    FROM s LEFT JOIN p ON s.key = p.key)
SELECT (SELECT max(run_id) FROM sync_run) + 1 AS run_id, 'CL' AS entity, key, left_description AS description_left,
       CASE WHEN in_left AND in_right AND {fold(left_description)} = {fold(right_description)} THEN coalesce(right_description, '')
            ELSE right_description END AS description_right
FROM s
