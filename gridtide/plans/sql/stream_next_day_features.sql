-- uses: demand_lists
SELECT ba_code, last_date + 1 AS date,
       demand[-1] AS demand_lag_1,
       demand[-2] AS demand_lag_2,
       demand[-3] AS demand_lag_3,
       demand[-7] AS demand_lag_7,
       demand[-14] AS demand_lag_14,
       demand[-28] AS demand_lag_28,
       list_avg(demand[-7:]) AS demand_roll_mean_7,
       list_avg(demand[-28:]) AS demand_roll_mean_28,
       list_stddev_samp(demand[-7:]) AS demand_roll_std_7,
       list_stddev_samp(demand[-28:]) AS demand_roll_std_28
FROM demand_lists
