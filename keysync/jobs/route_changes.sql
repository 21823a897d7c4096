SELECT entity,
       CASE WHEN entity IN ('UM','MC','PC','TM','PS','CL','FM','SE','GE','MV','AV','NM','MO','FS','GC','FA','WI') THEN 'lookup'
            WHEN entity = 'MAT' THEN 'material' WHEN entity = 'MOD' THEN 'model' ELSE 'supplier' END AS route,
       count(*) AS pages
FROM plm_page GROUP BY entity
