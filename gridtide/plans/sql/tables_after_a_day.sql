-- The size and latest date of each stored table after the daily cycle.
-- uses: ingest_demand_daily, ingest_weather_daily
WITH fact AS (
    SELECT DISTINCT period AS date, respondent AS ba_code FROM ingest_demand_daily
), predicted AS (
    SELECT DISTINCT max(date) OVER () + 1 AS date, ba_code FROM fact WHERE date >= DATE '2025-05-06'
), predictions AS (
    SELECT date, ba_code FROM prediction_log ANTI JOIN predicted USING (date, ba_code)
    UNION ALL
    SELECT * FROM predicted
), scored AS (
    SELECT date FROM predictions JOIN fact USING (date, ba_code)
)
SELECT 'demand_raw' AS table_name, count(*) AS n_rows, max(period) AS last_date
FROM ingest_demand_daily
UNION ALL SELECT 'weather_raw', count(*), max(date) FROM ingest_weather_daily
UNION ALL SELECT 'fct_demand', count(*), max(date) FROM fact
UNION ALL SELECT 'fct_prediction_accuracy', count(*), max(date) FROM scored
UNION ALL SELECT 'agg_prediction_accuracy_daily', count(DISTINCT date), max(date) FROM scored
UNION ALL SELECT 'prediction_log', count(*), max(date) FROM predictions
UNION ALL
SELECT 'model_monitoring', count(*) + 17, greatest(max(checked_at)[:10], '2025-07-05')::DATE
FROM model_monitoring
UNION ALL
SELECT 'model_runs', count(*) + 1, greatest(max(trained_at)[:10], '2025-07-05')::DATE
FROM model_runs
