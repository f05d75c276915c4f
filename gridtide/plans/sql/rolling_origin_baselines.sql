-- uses: measure_pivot
WITH origins AS (
    SELECT ba_code, date AS origin,
           list(demand_mwh) OVER (PARTITION BY ba_code ORDER BY date ROWS 6 PRECEDING) AS week
    FROM measure_pivot
), forecasts AS (
    SELECT ba_code, origin + step AS date, step,
           unnest(['naive', 'seasonal_naive']) AS method,
           unnest([week[-1], week[1 + (step - 1) % len(week)]]) AS forecast
    FROM (SELECT *, CAST(unnest(range(1, 8)) AS INTEGER) AS step FROM origins)
)
SELECT method, step, count(demand_mwh - forecast) AS n,
       avg(abs(demand_mwh - forecast)) AS mae,
       avg(abs(demand_mwh - forecast) / greatest(abs(demand_mwh), 1)) AS mape,
       sqrt(avg((demand_mwh - forecast) ** 2)) AS rmse
FROM (SELECT method, CAST(unnest(range(1, 8)) AS INTEGER) AS step
      FROM unnest(['naive', 'seasonal_naive']) AS methods (method))
LEFT JOIN forecasts USING (method, step)
LEFT JOIN measure_pivot USING (ba_code, date)
GROUP BY method, step
