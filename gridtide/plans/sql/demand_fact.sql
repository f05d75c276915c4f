-- uses: measure_pivot, weather_staging, calendar_days
SELECT date, ba_code, demand_mwh, demand_forecast_mwh, temp_max_c, temp_min_c, temp_mean_c,
       dayofweek, is_weekend, month, is_holiday, holiday_name
FROM measure_pivot
LEFT JOIN weather_staging USING (date, ba_code)
LEFT JOIN calendar_days USING (date)
