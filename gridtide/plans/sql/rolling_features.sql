-- uses: measure_pivot
SELECT date, ba_code,
       avg(demand_mwh) OVER week AS demand_roll_mean_7,
       avg(demand_mwh) OVER four_weeks AS demand_roll_mean_28,
       stddev_samp(demand_mwh) OVER week AS demand_roll_std_7,
       stddev_samp(demand_mwh) OVER four_weeks AS demand_roll_std_28
FROM measure_pivot
WINDOW series AS (PARTITION BY ba_code ORDER BY date),
       week AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       four_weeks AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
