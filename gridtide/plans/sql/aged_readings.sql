-- Demand readings with the days between their period and the UTC date of their ingestion.
SELECT *, CAST(CAST(make_timestamp(epoch_us(ingested_at)) AS DATE) - period AS INTEGER) AS age_days
FROM demand_readings
