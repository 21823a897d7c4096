SELECT DISTINCT i.read_seq, i.item_no, i.vendor_no,
       CASE WHEN v.vendor_no IS NULL THEN 'missing' ELSE 'blocked' END AS problem
FROM erp_item i LEFT JOIN erp_vendor v ON i.vendor_no = v.vendor_no
WHERE i.vendor_no IS NOT NULL AND i.vendor_no <> '' AND (v.vendor_no IS NULL OR v.blocked <> 0)
