-- uses: weather_forecast_rows, weather_staging
WITH observed AS (SELECT * FROM weather_staging WHERE temp_mean_c IS NOT NULL)
SELECT lead_days, count(*) AS n,
       avg(abs(forecast.temp_mean_c - actual.temp_mean_c)) AS forecast_mae,
       avg(abs(carried.temp_mean_c - actual.temp_mean_c)) AS carried_mae
FROM weather_forecast_rows AS forecast
JOIN observed AS actual ON actual.ba_code = forecast.ba_code AND actual.date = forecast.date
ASOF JOIN observed AS carried
    ON carried.ba_code = forecast.ba_code AND carried.date < forecast.date - forecast.lead_days
WHERE forecast.temp_mean_c IS NOT NULL
GROUP BY lead_days
