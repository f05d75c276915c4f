-- uses: lag_features
SELECT date, count(*) AS n_predictions,
       avg(abs(demand_mwh - demand_lag_7)) AS mae,
       avg(abs(demand_mwh - demand_lag_7) / demand_mwh) FILTER (demand_mwh > 0) AS mape,
       sqrt(avg((demand_mwh - demand_lag_7) ** 2)) AS rmse
FROM lag_features
WHERE demand_lag_7 IS NOT NULL
GROUP BY date
