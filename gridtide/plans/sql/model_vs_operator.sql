-- uses: measure_pivot
SELECT ba_code, count(*) AS n_days,
       avg(abs(demand_mwh - predicted) / greatest(abs(demand_mwh), 1)) AS model_mape,
       avg(abs(demand_mwh - demand_forecast_mwh) / greatest(abs(demand_mwh), 1)) AS operator_mape,
       model_mape < operator_mape AS beats_operator
FROM (SELECT date, ba_code, avg(predicted_demand_mwh) AS predicted FROM prediction_log GROUP BY ALL)
JOIN measure_pivot USING (date, ba_code)
WHERE demand_mwh IS NOT NULL AND demand_forecast_mwh IS NOT NULL AND predicted IS NOT NULL
GROUP BY ba_code
