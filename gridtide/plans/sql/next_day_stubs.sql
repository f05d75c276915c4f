-- A fact row without demand for each active series' next day, with the carried temperature.
-- uses: demand_fact, calendar_days
SELECT * EXCLUDE (year)
FROM (SELECT max(max(date)) OVER () + 1 AS date, ba_code,
             last(temp_mean_c ORDER BY date) FILTER (temp_mean_c IS NOT NULL) AS temp_mean_c
      FROM demand_fact
      WHERE date >= DATE '2025-05-06'
      GROUP BY ba_code)
LEFT JOIN calendar_days USING (date)
