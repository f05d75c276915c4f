-- uses: prediction_accuracy
SELECT ba_code, count(*) AS n,
       avg(abs_error / greatest(abs(actual_demand_mwh), 1)) AS mape,
       sqrt(avg(abs_error ** 2)) AS rmse
FROM prediction_accuracy
WHERE abs_error IS NOT NULL
GROUP BY ba_code
