-- uses: prediction_accuracy, mape_by_series
SELECT avg(abs_error / greatest(abs(actual_demand_mwh), 1)) AS mape,
       (SELECT avg(mape_by_series.mape) FROM mape_by_series) AS mape_per_ba_mean,
       sqrt(avg(abs_error ** 2)) AS rmse,
       count(*) AS n,
       count(DISTINCT ba_code) AS n_ba
FROM prediction_accuracy
WHERE abs_error IS NOT NULL
