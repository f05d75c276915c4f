-- uses: demand_fact
SELECT * EXCLUDE (temp_max_c, temp_min_c)
FROM demand_fact
WHERE ba_code IN (SELECT ba_code FROM lookup_requests WHERE route IN ('history', 'forecast'))
