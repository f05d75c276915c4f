-- uses: measure_pivot
SELECT date, ba_code, demand_mwh,
       lag(demand_mwh, 1) OVER series AS demand_lag_1,
       lag(demand_mwh, 2) OVER series AS demand_lag_2,
       lag(demand_mwh, 3) OVER series AS demand_lag_3,
       lag(demand_mwh, 7) OVER series AS demand_lag_7,
       lag(demand_mwh, 14) OVER series AS demand_lag_14,
       lag(demand_mwh, 28) OVER series AS demand_lag_28
FROM measure_pivot
WINDOW series AS (PARTITION BY ba_code ORDER BY date)
