-- uses: features_by_history
SELECT *
FROM (SELECT date, ba_code, if(date <= max(date) OVER () - 28, 'train', 'valid') AS split,
             * EXCLUDE (history, date, ba_code, demand_forecast_mwh)
      FROM features_by_history
      WHERE history = 'training')
WHERE COLUMNS(*) IS NOT NULL
