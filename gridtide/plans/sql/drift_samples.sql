-- The values of every comparison that some drift report makes, each on its side.
-- uses: features_by_history, demand_fact
WITH feature_values AS (
    UNPIVOT (SELECT history, date,
                    CAST(COLUMNS('_lag_|_roll_|dayofweek|^is_|month|temp_mean_c|_degree_') AS DOUBLE)
             FROM features_by_history)
    ON COLUMNS(* EXCLUDE (history, date)) INTO NAME feature VALUE value
), signals AS (
    SELECT ba_code, date, unnest(['demand_mwh', 'temp_mean_c']) AS feature,
           unnest([demand_mwh, temp_mean_c]) AS value
    FROM demand_fact
), aged AS (
    SELECT 'bins' AS report, '' AS subject, feature, value, DATE '2025-07-05' - date AS age
    FROM feature_values
    WHERE history = 'whole'
    UNION ALL
    SELECT 'by series', ba_code, feature, value, DATE '2025-07-05' - date FROM signals
    UNION ALL
    SELECT 'monthly', CAST(check_date AS VARCHAR), feature, value, check_date - date
    FROM signals
    JOIN (SELECT DISTINCT date AS check_date FROM demand_fact WHERE day(date) = 1)
        ON date BETWEEN check_date - 395 AND check_date
)
SELECT * EXCLUDE (age), true AS is_reference FROM aged WHERE age BETWEEN 30 AND 395
UNION ALL
SELECT * EXCLUDE (age), false FROM aged WHERE age BETWEEN 0 AND 30
UNION ALL
SELECT 'daily', '', feature, value, history = 'last year'
FROM feature_values
WHERE history IN ('last year', 'last month')
