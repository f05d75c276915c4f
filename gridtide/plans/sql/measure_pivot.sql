-- uses: current_demand
SELECT period AS date,
       respondent AS ba_code,
       max(value) FILTER (type = 'D') AS demand_mwh,
       max(value) FILTER (type = 'DF') AS demand_forecast_mwh
FROM current_demand
GROUP BY period, respondent
