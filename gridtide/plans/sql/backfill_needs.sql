-- uses: current_demand, stream_revision_upsert
SELECT respondent,
       count(*) - count(timely.period) AS n_missing,
       count(timely.period) AS n_stale,
       min(period) AS start_date,
       max(period) AS end_date
FROM current_demand LEFT JOIN stream_revision_upsert AS timely USING (respondent, type, period)
WHERE timely.period IS NULL OR timely.value IS DISTINCT FROM current_demand.value
GROUP BY respondent
