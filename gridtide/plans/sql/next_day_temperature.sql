-- uses: next_day_features, weather_forecast_rows
WITH newest AS (
    SELECT date, ba_code, temp_mean_c AS forecast_temp_c
    FROM weather_forecast_rows
    WHERE temp_mean_c IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date, ba_code ORDER BY fetched_at DESC, request_id DESC, position DESC) = 1
)
SELECT *,
       coalesce(forecast_temp_c, carried_temp_c) AS temp_mean_c,
       CASE WHEN forecast_temp_c IS NOT NULL THEN 'forecast'
            WHEN carried_temp_c IS NOT NULL THEN 'carried'
            ELSE 'missing' END AS origin
FROM (SELECT date, ba_code, temp_mean_c AS carried_temp_c FROM next_day_features)
LEFT JOIN newest USING (date, ba_code)
