WITH pos AS (
    SELECT entity, skip, count(*) AS requests, count(*) - count(records) AS failed,
           arg_max_null(records, fetch_id) FILTER (WHERE records IS NOT NULL) AS records
    FROM {page_fetch} GROUP BY entity, skip)
SELECT entity, sum(requests)::BIGINT AS requests, sum(failed)::BIGINT AS failed, count(records) AS usable_pages,
       coalesce(sum(records), 0)::BIGINT AS records
FROM pos GROUP BY entity
