-- Every entry of every readable demand page, valid or not.
-- uses: page_documents
WITH fields AS (
    SELECT request_id, page_offset, fetched_at, position,
           entry ->> 'period' AS period_text,
           entry ->> 'respondent' AS respondent,
           entry ->> 'type' AS type,
           entry ->> 'timezone' AS timezone,
           trim(entry ->> 'value', ' ') AS value_text
    FROM (SELECT request_id, page_offset, fetched_at,
                 unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
          FROM page_documents)
)
SELECT * EXCLUDE (period_text, value_text),
       CASE WHEN regexp_full_match(period_text, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(period_text AS DATE) END AS period,
       CASE WHEN regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(TRY_CAST(value_text AS DOUBLE))
            THEN TRY_CAST(value_text AS DOUBLE) END AS value
FROM fields
