-- uses: demand_lists
SELECT last_date + step AS date, ba_code, step, demand[-1] AS demand_mwh
FROM (SELECT *, CAST(unnest(range(1, 15)) AS INTEGER) AS step FROM demand_lists)
