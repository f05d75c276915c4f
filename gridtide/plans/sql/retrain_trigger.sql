-- uses: latest_drift_snapshot, model_scorecard
SELECT *,
       n_drifted >= 1 AS from_drift,
       coalesce(latest_mape > 0.08, false) AS from_metrics,
       from_drift OR from_metrics AS retrain
FROM (SELECT max(checked_at) AS checked_at,
             (SELECT trained_at FROM model_scorecard) AS trained_at,
             count(*) FILTER (drifted) AS n_drifted,
             (SELECT mape_per_ba_mean FROM model_scorecard) AS latest_mape
      FROM latest_drift_snapshot)
