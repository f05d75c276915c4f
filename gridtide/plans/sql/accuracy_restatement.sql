WITH actuals AS (
    SELECT period AS date, respondent AS ba_code,
           first(value ORDER BY ingested_at, value DESC NULLS LAST) AS earliest,
           first(value ORDER BY ingested_at DESC, value DESC NULLS LAST) AS latest
    FROM demand_readings
    WHERE type = 'D'
    GROUP BY period, respondent
)
SELECT date,
       count(*) AS n_predictions,
       count(*) FILTER (earliest IS DISTINCT FROM latest) AS n_revised,
       avg(abs(predicted_demand_mwh - earliest) / earliest) FILTER (earliest > 0) AS first_mape,
       avg(abs(predicted_demand_mwh - latest) / latest) FILTER (latest > 0) AS current_mape
FROM prediction_log JOIN actuals USING (date, ba_code)
GROUP BY date
