-- uses: measure_pivot
WITH scored AS (
    SELECT date, ba_code, predicted_demand_mwh, demand_mwh AS actual_demand_mwh,
           abs(predicted_demand_mwh - demand_mwh) AS miss
    FROM (SELECT date, ba_code, max(predicted_demand_mwh) AS predicted_demand_mwh
          FROM prediction_log
          WHERE predicted_demand_mwh IS NOT NULL
          GROUP BY date, ba_code)
    LEFT JOIN measure_pivot USING (date, ba_code)
), with_past AS (
    SELECT *,
           (SELECT list(miss ORDER BY miss)
            FROM scored AS past
            WHERE past.ba_code = scored.ba_code AND past.miss IS NOT NULL
              AND scored.date - past.date BETWEEN 1 AND 90) AS misses
    FROM scored
), banded AS (
    SELECT *, coalesce(len(misses), 0) AS n_errors,
           misses[CAST(ceil(9 * (n_errors + 1) / 10) AS INTEGER)] AS half_width
    FROM with_past
)
SELECT date, ba_code, predicted_demand_mwh, actual_demand_mwh, n_errors, half_width,
       if(predicted_demand_mwh < half_width, 0, predicted_demand_mwh - half_width) AS lower_mwh,
       if(predicted_demand_mwh < -half_width, 0, predicted_demand_mwh + half_width) AS upper_mwh,
       miss <= half_width AS covered
FROM banded
