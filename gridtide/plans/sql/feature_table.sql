-- uses: features_by_history
SELECT date, ba_code, demand_mwh, demand_forecast_mwh, temp_mean_c,
       dayofweek, is_weekend, month, is_holiday, holiday_name,
       COLUMNS('^demand_(lag|roll)_'), heating_degree_days, cooling_degree_days
FROM features_by_history
WHERE history = 'whole'
