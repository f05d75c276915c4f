-- uses: prediction_accuracy
SELECT date, count(*) AS n_predictions, avg(abs_error) AS mae, avg(pct_error) AS mape,
       sqrt(avg(abs_error ** 2)) AS rmse
FROM prediction_accuracy
GROUP BY date
