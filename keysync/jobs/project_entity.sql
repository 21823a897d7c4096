SELECT 'UM' AS tblcode, 'S01' AS siteid, code, description, ext_code AS attrc02 FROM erp_lookup WHERE table_name = 'Unit of Measure'
