SELECT code, replace(code, ' ', '§') AS escaped FROM (SELECT DISTINCT code FROM erp_lookup WHERE table_name = 'Season')
