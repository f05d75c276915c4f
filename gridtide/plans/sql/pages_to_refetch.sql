-- uses: page_documents, demand_page_assembly
WITH readable AS (
    SELECT request_id, page_offset, arg_max(len(entries), fetched_at) AS size
    FROM page_documents
    WHERE entries IS NOT NULL
    GROUP BY request_id, page_offset
), due AS (
    SELECT request_id, CAST(0 AS BIGINT) AS page_offset FROM demand_pages
    UNION SELECT request_id, page_offset FROM demand_pages
    UNION SELECT request_id, page_offset + size FROM readable
), asked_for AS (
    SELECT DISTINCT ON (request_id) request_id, ba_code, timezone
    FROM demand_pages
    ORDER BY ba_code DESC, timezone DESC NULLS LAST
)
SELECT request_id, ba_code, timezone, page_offset,
       least(total, (SELECT min(later.page_offset)
                     FROM due AS later
                     WHERE later.request_id = due.request_id
                       AND later.page_offset > due.page_offset)) AS end_offset,
       (SELECT count(DISTINCT fetched_at)
        FROM demand_pages AS tried
        WHERE tried.request_id = due.request_id AND tried.page_offset = due.page_offset
       ) AS n_attempts
FROM due
ANTI JOIN readable USING (request_id, page_offset)
JOIN demand_page_assembly USING (request_id)
JOIN asked_for USING (request_id)
WHERE status = 'incomplete' AND (total IS NULL OR page_offset < total)
