-- The latest weather reading of each key.
SELECT date, ba_code, temp_max_c, temp_min_c, temp_mean_c, ingested_at
FROM weather_readings
QUALIFY row_number() OVER (PARTITION BY ba_code, date ORDER BY ingested_at DESC) = 1
