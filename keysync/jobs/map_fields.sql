SELECT code, description, ext_code, parent_code, ext_code AS attrc01, parent_code AS parentcode FROM erp_lookup WHERE table_name = 'WIP Code'
