-- The demand panel as it stood a week ago.
SELECT period AS date, respondent AS ba_code,
       first(value ORDER BY ingested_at DESC, value DESC NULLS LAST)
           FILTER (type = 'D') AS demand_mwh,
       first(value ORDER BY ingested_at DESC, value DESC NULLS LAST)
           FILTER (type = 'DF') AS demand_forecast_mwh
FROM demand_readings
WHERE ingested_at < TIMESTAMPTZ '2025-06-28 00:00:00+00'
GROUP BY period, respondent
