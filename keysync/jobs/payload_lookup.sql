SELECT 'MO' AS tblcode, code, CASE WHEN description = '' THEN code ELSE description END AS description,
       coalesce(enabled = 0, false) AS dropped, ext_code AS attrc02
FROM {lookup_left(Template Header)}
