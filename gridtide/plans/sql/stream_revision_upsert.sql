-- uses: aged_readings
SELECT period, respondent, type, value, ingested_at
FROM aged_readings
WHERE age_days <= 15
QUALIFY row_number() OVER (
    PARTITION BY respondent, type, period ORDER BY ingested_at DESC, value DESC NULLS LAST) = 1
