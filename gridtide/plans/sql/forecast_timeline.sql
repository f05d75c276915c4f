-- uses: measure_pivot
WITH shown AS (
    SELECT date, ba_code, max(predicted_demand_mwh) AS predicted FROM prediction_log GROUP BY ALL
)
SELECT date, ba_code, demand_mwh AS value, false AS is_forecast,
       CASE WHEN date >= DATE '2025-04-06' THEN predicted END AS past_prediction
FROM measure_pivot LEFT JOIN shown USING (date, ba_code)
QUALIFY row_number() OVER (PARTITION BY ba_code ORDER BY date DESC) <= 90
UNION ALL
SELECT date, ba_code, predicted, true, NULL
FROM (SELECT ba_code, max(date) + 1 AS date FROM measure_pivot GROUP BY ba_code)
JOIN shown USING (date, ba_code)
WHERE predicted IS NOT NULL
