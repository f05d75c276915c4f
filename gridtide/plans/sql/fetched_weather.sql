-- The newest archive row of each weather key.
-- uses: weather_actual_rows
SELECT date, ba_code, temp_max_c, temp_min_c, temp_mean_c, fetched_at AS ingested_at
FROM weather_actual_rows
QUALIFY row_number() OVER (
    PARTITION BY ba_code, date ORDER BY fetched_at DESC, request_id DESC, position DESC) = 1
