-- uses: measure_pivot
SELECT date, ba_code, predicted_demand_mwh,
       demand_mwh AS actual_demand_mwh,
       abs(predicted_demand_mwh - demand_mwh) AS abs_error,
       CASE WHEN demand_mwh > 0 THEN abs_error / demand_mwh END AS pct_error
FROM prediction_log JOIN measure_pivot USING (date, ba_code)
