-- Every position of every readable weather response; the date is null where it is no real one.
-- uses: response_documents
SELECT request_id, CAST(place - 1 AS INTEGER) AS position, ba_code, fetched_at, endpoint,
       CASE WHEN regexp_full_match(day ->> '$', '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(day ->> '$' AS DATE) END AS date,
       nullif(nullif(TRY_CAST(high::VARCHAR AS DOUBLE), 'inf'), '-inf') AS temp_max_c,
       nullif(nullif(TRY_CAST(low::VARCHAR AS DOUBLE), 'inf'), '-inf') AS temp_min_c,
       nullif(nullif(TRY_CAST(mean::VARCHAR AS DOUBLE), 'inf'), '-inf') AS temp_mean_c
FROM (SELECT request_id, ba_code, fetched_at, endpoint, generate_subscripts(times, 1) AS place,
             unnest(times) AS day, unnest(highs) AS high, unnest(lows) AS low, unnest(means) AS mean
      FROM response_documents
      WHERE readable)
