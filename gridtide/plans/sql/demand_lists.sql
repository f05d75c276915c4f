-- Each series' whole demand as a list, oldest first.
-- uses: measure_pivot
SELECT ba_code, max(date) AS last_date, list(demand_mwh ORDER BY date) AS demand
FROM measure_pivot
GROUP BY ba_code
