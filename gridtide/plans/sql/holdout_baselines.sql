-- uses: measure_pivot
WITH dated AS (
    SELECT *, date > max(date) OVER () - 28 AS held_out FROM measure_pivot
), steps AS (
    SELECT *, CAST(unnest(range(1, 29)) AS INTEGER) AS step
    FROM (SELECT ba_code, max(date) AS last_date, list(demand_mwh ORDER BY date)[-7:] AS week
          FROM dated WHERE NOT held_out GROUP BY ba_code)
), forecasts AS (
    SELECT 'naive' AS method, ba_code, last_date + step AS date, week[-1] AS forecast FROM steps
    UNION ALL
    SELECT 'seasonal_naive', ba_code, last_date + step, week[1 + (step - 1) % len(week)] FROM steps
    UNION ALL
    SELECT 'operator', ba_code, date, demand_forecast_mwh FROM dated
), pairs AS (
    SELECT method, ba_code, abs(demand_mwh - forecast) AS error,
           error / greatest(abs(demand_mwh), 1) AS ape,
           count(*) OVER (PARTITION BY method, ba_code) AS series_pairs
    FROM forecasts JOIN dated USING (ba_code, date)
    WHERE held_out AND demand_mwh IS NOT NULL AND forecast IS NOT NULL
)
SELECT method, count(error) AS n, count(DISTINCT ba_code) AS n_ba, avg(ape) AS mape,
       sum(ape / series_pairs) / n_ba AS mape_per_ba_mean, sqrt(avg(error ** 2)) AS rmse
FROM (SELECT unnest(['naive', 'seasonal_naive', 'operator']) AS method)
LEFT JOIN pairs USING (method)
GROUP BY method
