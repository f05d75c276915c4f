-- uses: page_documents
WITH counted AS (
    SELECT request_id, page_offset, len(entries) AS size,
           TRY_CAST(document ->> '$.response.total' AS BIGINT) AS announced
    FROM page_documents
    WHERE entries IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, page_offset ORDER BY fetched_at DESC) = 1
)
SELECT request_id,
       count(size) AS n_pages,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS n_entries,
       max(announced) AS total,
       CASE WHEN sum(size) >= max(announced) THEN 'complete'
            WHEN arg_max(size, page_offset) = 0 THEN 'exhausted'
            ELSE 'incomplete' END AS status
FROM (SELECT DISTINCT request_id FROM demand_pages) LEFT JOIN counted USING (request_id)
GROUP BY request_id
