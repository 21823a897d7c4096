SELECT entity, skip, coalesce(max(fetch_id) FILTER (WHERE records IS NOT NULL), max(fetch_id)) AS fetch_id,
       count(records) > 0 AS usable, CAST(arg_max_null(records, fetch_id) FILTER (WHERE records IS NOT NULL) AS INTEGER) AS records,
       count(*) AS fetches
FROM {page_fetch} GROUP BY entity, skip
