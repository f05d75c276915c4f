-- uses: features_by_history, next_day_stubs
SELECT * EXCLUDE (history, demand_forecast_mwh, demand_mwh)
FROM features_by_history SEMI JOIN next_day_stubs USING (date, ba_code)
WHERE history = 'scoring'
