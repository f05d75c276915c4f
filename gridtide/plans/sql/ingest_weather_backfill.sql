-- uses: current_weather, fetched_weather
WITH batch AS (
    SELECT * REPLACE (TIMESTAMPTZ '2025-07-05 10:10:00+00' AS ingested_at)
    FROM fetched_weather SEMI JOIN balancing_authorities USING (ba_code)
    WHERE date BETWEEN DATE '2019-01-01' AND DATE '2025-07-05'
)
SELECT * FROM batch
UNION ALL
SELECT * FROM current_weather ANTI JOIN batch USING (ba_code, date)
