SELECT dropped,
       CASE WHEN dropped IS NULL THEN NULL
            ELSE {key(dropped)} IN ('1', 'true', 'on', 'yes') END AS flag
FROM (SELECT DISTINCT rec->>'dropped' AS dropped FROM {api_record})
