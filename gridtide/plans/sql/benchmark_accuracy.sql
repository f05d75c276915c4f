-- uses: measure_pivot
SELECT avg(abs(demand_mwh - demand_forecast_mwh) / greatest(abs(demand_mwh), 1)) AS mape,
       sqrt(avg((demand_mwh - demand_forecast_mwh) ** 2)) AS rmse,
       count(*) AS n
FROM measure_pivot
WHERE demand_mwh IS NOT NULL AND demand_forecast_mwh IS NOT NULL
