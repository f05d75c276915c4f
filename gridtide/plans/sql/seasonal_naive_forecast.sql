-- uses: demand_lists
SELECT last_date + step AS date, ba_code, step, week[1 + (step - 1) % len(week)] AS demand_mwh
FROM (SELECT *, demand[-7:] AS week, CAST(unnest(range(1, 15)) AS INTEGER) AS step FROM demand_lists)
