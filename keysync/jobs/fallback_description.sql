SELECT table_name, code,
       CASE WHEN table_name = 'Collection' THEN coalesce(description, code)
            WHEN description = '' THEN code ELSE description END AS description
FROM erp_lookup WHERE table_name IN ('Collection', 'Season')
