-- uses: demand_fact
SELECT CASE WHEN is_holiday = 1 THEN 'holiday'
            WHEN is_weekend = 1 THEN 'weekend'
            WHEN is_weekend = 0 THEN 'workday'
            ELSE 'unknown' END AS day_type,
       CASE WHEN temp_mean_c IS NULL THEN 'unknown'
            WHEN temp_mean_c >= 25 THEN 'hot'
            WHEN temp_mean_c >= 10 THEN 'mild'
            ELSE 'cold' END AS weather,
       count(*) AS n,
       avg(abs(predicted_demand_mwh / demand_mwh - 1)) AS mape,
       avg(predicted_demand_mwh / demand_mwh) - 1 AS bias,
       avg(abs(demand_forecast_mwh / demand_mwh - 1)) AS operator_mape
FROM prediction_log JOIN demand_fact USING (date, ba_code)
WHERE demand_mwh > 0 AND predicted_demand_mwh IS NOT NULL
GROUP BY ALL
