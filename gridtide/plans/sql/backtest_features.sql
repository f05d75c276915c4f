-- uses: features_by_history, demand_fact
SELECT * EXCLUDE (history, demand_forecast_mwh)
FROM features_by_history
WHERE history = 'backtest' AND date >= (SELECT max(date) - 89 FROM demand_fact)
