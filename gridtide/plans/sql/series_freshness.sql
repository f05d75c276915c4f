-- uses: demand_fact
SELECT ba_code,
       count(registry.ba_code) > 0 AS registered,
       count(date) AS n_rows,
       count(date) - count(demand_mwh) AS n_null_demand,
       min(date) AS first_date,
       max(date) AS last_date,
       CAST(max(max(date)) OVER () - max(date) AS INTEGER) AS days_behind,
       last(temp_mean_c ORDER BY date) FILTER (temp_mean_c IS NOT NULL) AS last_temp_mean_c
FROM demand_fact FULL JOIN balancing_authorities AS registry USING (ba_code)
GROUP BY ba_code
