-- uses: page_documents, page_entries, response_documents, response_days
WITH bad_entries AS (
    SELECT request_id, page_offset, fetched_at, count(DISTINCT position) AS n_bad_entries
    FROM page_entries
    WHERE period IS NULL OR respondent IS NULL OR type IS NULL
    GROUP BY ALL
), bad_days AS (
    SELECT request_id, count(*) AS n_bad_entries FROM response_days WHERE date IS NULL GROUP BY ALL
), payloads AS (
    SELECT 'demand' AS feed, request_id, page_offset, fetched_at, ba_code, document,
           entries IS NOT NULL AS readable, n_bad_entries
    FROM page_documents LEFT JOIN bad_entries USING (request_id, page_offset, fetched_at)
    UNION
    SELECT 'weather', request_id, 0, fetched_at, ba_code, document, readable, n_bad_entries
    FROM response_documents LEFT JOIN bad_days USING (request_id)
)
SELECT feed, request_id, page_offset, fetched_at, ba_code,
       CASE WHEN document IS NULL THEN 'not_json'
            WHEN NOT readable THEN 'bad_shape'
            ELSE 'bad_entries' END AS reason,
       n_bad_entries
FROM payloads
WHERE NOT readable OR n_bad_entries > 0
