-- uses: stability_indexes
SELECT feature, coalesce(psi, 0) AS psi, coalesce(drifted, false) AS drifted,
       TIMESTAMPTZ '2025-07-05 11:00:00+00' AS checked_at
FROM unnest([
    'demand_lag_1', 'demand_lag_2', 'demand_lag_3', 'demand_lag_7', 'demand_lag_14', 'demand_lag_28',
    'demand_roll_mean_7', 'demand_roll_mean_28', 'demand_roll_std_7', 'demand_roll_std_28',
    'dayofweek', 'is_weekend', 'month', 'is_holiday',
    'temp_mean_c', 'heating_degree_days', 'cooling_degree_days'
]) AS numeric_features (feature)
LEFT JOIN (SELECT * FROM stability_indexes WHERE report = 'daily') USING (feature)
