WITH pos AS (
    SELECT entity, skip, count(*) AS fetches, count(records) AS good,
           arg_max_null(records, fetch_id) FILTER (WHERE records IS NOT NULL) AS records
    FROM {page_fetch} GROUP BY entity, skip)
SELECT entity, skip, 'failed' AS reason, fetches AS attempts FROM pos WHERE good = 0
UNION ALL
SELECT p.entity, p.skip + 1000, 'missing', 0 FROM pos p
WHERE p.records = 1000 AND NOT EXISTS (SELECT 1 FROM pos q WHERE q.entity = p.entity AND q.skip = p.skip + 1000)
