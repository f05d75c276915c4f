-- Each run resolves, by itself, the readings that had come by then.
-- uses: measure_pivot, calendar_days
WITH runs AS (
    SELECT CAST(range AS DATE) AS run_date, range + INTERVAL 11 HOUR AS run_time
    FROM range(TIMESTAMP '2025-04-07', TIMESTAMP '2025-07-06', INTERVAL 1 DAY)
), known_demand AS (
    SELECT run_date, period AS date, respondent AS ba_code,
           first(value ORDER BY ingested_at DESC, value DESC NULLS LAST)
               FILTER (type = 'D') AS demand_mwh
    FROM runs JOIN demand_readings ON ingested_at < run_time AND period >= run_date - 60
    GROUP BY ALL
), known_weather AS (
    SELECT run_date, date, ba_code, first(temp_mean_c ORDER BY ingested_at DESC) AS temp_mean_c
    FROM runs JOIN weather_readings ON ingested_at < run_time AND date >= run_date - 60
    GROUP BY ALL
), tails AS (
    SELECT run_date, ba_code, max(max(date)) OVER (PARTITION BY run_date) + 1 AS date,
           list(demand_mwh ORDER BY date DESC) AS tail,
           last(temp_mean_c ORDER BY date) FILTER (temp_mean_c IS NOT NULL) AS temp_mean_c
    FROM known_demand LEFT JOIN known_weather USING (run_date, date, ba_code)
    GROUP BY run_date, ba_code
)
SELECT run_date, ba_code, date, demand_mwh AS actual_demand_mwh,
       tail[1] AS demand_lag_1, tail[2] AS demand_lag_2, tail[3] AS demand_lag_3,
       tail[7] AS demand_lag_7, tail[14] AS demand_lag_14, tail[28] AS demand_lag_28,
       list_avg(tail[:7]) AS demand_roll_mean_7, list_avg(tail[:28]) AS demand_roll_mean_28,
       list_stddev_samp(tail[:7]) AS demand_roll_std_7,
       list_stddev_samp(tail[:28]) AS demand_roll_std_28,
       dayofweek, is_weekend, month, is_holiday,
       coalesce(holiday_name, 'none') AS holiday_name,
       temp_mean_c,
       if(temp_mean_c > 18, 0, 18 - temp_mean_c) AS heating_degree_days,
       if(temp_mean_c < 18, 0, temp_mean_c - 18) AS cooling_degree_days
FROM tails
LEFT JOIN measure_pivot USING (date, ba_code)
LEFT JOIN calendar_days USING (date)
