SELECT vendor_no, coalesce(country, '') AS country, CAST(blocked AS VARCHAR) AS blocked,
       CASE WHEN blocked = 0 THEN '1' ELSE '' END AS active,
       coalesce(strftime(modified_at, '%Y-%m-%d %H:%M:%S'), '') AS modified
FROM erp_vendor
