SELECT *
FROM (SELECT DISTINCT feature, psi, drifted, CAST(checked_at AS TIMESTAMPTZ) AS checked_at
      FROM model_monitoring)
QUALIFY checked_at = max(checked_at) OVER ()
