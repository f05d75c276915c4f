-- uses: demand_fact
SELECT * EXCLUDE (temp_max_c, temp_min_c)
FROM demand_fact
WHERE date BETWEEN DATE '2023-07-06' AND DATE '2025-07-05'
