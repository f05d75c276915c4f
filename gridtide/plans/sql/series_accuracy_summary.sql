-- uses: prediction_accuracy
SELECT ba_code, count(*) AS n, avg(abs_error) AS mae, avg(pct_error) AS mape
FROM prediction_accuracy
WHERE abs_error IS NOT NULL AND date >= DATE '2025-04-06'
GROUP BY ba_code
