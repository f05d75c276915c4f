-- The winning demand reading of each key.
SELECT period, respondent, type, value, ingested_at
FROM demand_readings
QUALIFY row_number() OVER (
    PARTITION BY respondent, type, period ORDER BY ingested_at DESC, value DESC NULLS LAST) = 1
