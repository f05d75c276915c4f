SELECT CAST(trained_at AS TIMESTAMPTZ) AS trained_at,
       mape_per_ba_mean, mape, rmse, operator_mape, n_train_rows,
       coalesce(mape_per_ba_mean < operator_mape, false) AS beats_operator
FROM model_runs
ORDER BY 1 DESC
LIMIT 1
