-- The model features, built separately within each stretch of history that some job reads.
-- uses: demand_fact, next_day_stubs
WITH histories AS (
    SELECT 'whole' AS history, * FROM demand_fact
    UNION ALL
    SELECT 'training', * FROM demand_fact WHERE date BETWEEN '2023-07-06' AND '2025-07-05'
    UNION ALL
    SELECT 'backtest', * FROM demand_fact WHERE date >= (SELECT max(date) - 149 FROM demand_fact)
    UNION ALL
    SELECT 'last year', * FROM demand_fact WHERE date BETWEEN '2024-06-05' AND '2025-06-05'
    UNION ALL
    SELECT 'last month', * FROM demand_fact WHERE date BETWEEN '2025-06-05' AND '2025-07-05'
    UNION ALL
    SELECT 'scoring', * FROM demand_fact WHERE date >= '2025-05-06'
    UNION ALL BY NAME
    SELECT 'scoring' AS history, * FROM next_day_stubs
)
SELECT history, date, ba_code, demand_forecast_mwh, demand_mwh,
       lag(demand_mwh, 1) OVER series AS demand_lag_1,
       lag(demand_mwh, 2) OVER series AS demand_lag_2,
       lag(demand_mwh, 3) OVER series AS demand_lag_3,
       lag(demand_mwh, 7) OVER series AS demand_lag_7,
       lag(demand_mwh, 14) OVER series AS demand_lag_14,
       lag(demand_mwh, 28) OVER series AS demand_lag_28,
       avg(demand_mwh) OVER week AS demand_roll_mean_7,
       avg(demand_mwh) OVER four_weeks AS demand_roll_mean_28,
       stddev_samp(demand_mwh) OVER week AS demand_roll_std_7,
       stddev_samp(demand_mwh) OVER four_weeks AS demand_roll_std_28,
       dayofweek, is_weekend, month, is_holiday,
       coalesce(holiday_name, 'none') AS holiday_name,
       temp_mean_c,
       if(temp_mean_c > 18, 0, 18 - temp_mean_c) AS heating_degree_days,
       if(temp_mean_c < 18, 0, temp_mean_c - 18) AS cooling_degree_days
FROM histories
WINDOW series AS (PARTITION BY history, ba_code ORDER BY date),
       week AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       four_weeks AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
