SELECT CAST(NULL AS VARCHAR) AS key WHERE false
