-- uses: response_days
SELECT request_id, position, ba_code, fetched_at, date,
       CAST(date - CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS INTEGER) AS lead_days,
       temp_max_c, temp_min_c, temp_mean_c
FROM response_days
WHERE endpoint = 'forecast' AND date IS NOT NULL AND position < 7
