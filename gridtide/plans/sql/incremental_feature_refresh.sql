-- uses: lag_features, rolling_features, week_old_panel
SELECT lag_features.* EXCLUDE (demand_mwh), rolling_features.* EXCLUDE (date, ba_code)
FROM lag_features
JOIN rolling_features USING (date, ba_code)
LEFT JOIN week_old_panel AS earlier USING (date, ba_code)
QUALIFY bool_or(earlier.date IS NULL OR earlier.demand_mwh IS DISTINCT FROM lag_features.demand_mwh)
    OVER (PARTITION BY lag_features.ba_code ORDER BY lag_features.date ROWS 28 PRECEDING)
