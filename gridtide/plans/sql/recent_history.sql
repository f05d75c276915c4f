-- uses: measure_pivot
SELECT request_id, ba_code, date, demand_mwh
FROM lookup_requests JOIN measure_pivot USING (ba_code)
WHERE route = 'history'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY date DESC) <= coalesce(n_days, 90)
