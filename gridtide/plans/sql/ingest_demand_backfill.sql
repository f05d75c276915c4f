-- uses: current_demand, fetched_demand
WITH batch AS (
    SELECT * REPLACE (TIMESTAMPTZ '2025-07-05 10:00:00+00' AS ingested_at)
    FROM fetched_demand
    WHERE period BETWEEN DATE '2019-01-01' AND DATE '2025-07-04'
)
SELECT * FROM batch
UNION ALL
SELECT * FROM current_demand ANTI JOIN batch USING (respondent, type, period)
