SELECT *, max(trained_at) FILTER (promoted) OVER (ORDER BY trained_at) AS serving_trained_at
FROM (SELECT DISTINCT CAST(trained_at AS TIMESTAMPTZ) AS trained_at, mape_per_ba_mean,
             coalesce(mape_per_ba_mean < 0.08, false) AS promoted
      FROM model_runs)
