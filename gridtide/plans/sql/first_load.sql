-- uses: fetched_demand, fetched_weather, calendar_days
WITH panel AS (
    SELECT period AS date, respondent AS ba_code,
           max(value) FILTER (type = 'D') AS demand_mwh,
           max(value) FILTER (type = 'DF') AS demand_forecast_mwh
    FROM fetched_demand
    WHERE period BETWEEN DATE '2019-01-01' AND DATE '2025-07-04'
    GROUP BY period, respondent
)
SELECT panel.*, temp_max_c, temp_min_c, temp_mean_c,
       dayofweek, is_weekend, month, is_holiday, holiday_name
FROM panel LEFT JOIN fetched_weather USING (date, ba_code) LEFT JOIN calendar_days USING (date)
