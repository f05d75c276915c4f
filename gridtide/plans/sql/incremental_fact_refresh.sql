-- uses: demand_fact, week_old_panel
WITH old_weather AS (
    SELECT * EXCLUDE (ingested_at)
    FROM weather_readings
    WHERE ingested_at < TIMESTAMPTZ '2025-06-28 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY ba_code, date ORDER BY ingested_at DESC) = 1
), changed AS (
    SELECT date, ba_code, demand_mwh, demand_forecast_mwh, temp_max_c, temp_min_c, temp_mean_c
    FROM demand_fact
    EXCEPT
    SELECT * FROM week_old_panel LEFT JOIN old_weather USING (date, ba_code)
)
SELECT changed.*, if(week_old_panel.date IS NULL, 'inserted', 'updated') AS action
FROM changed LEFT JOIN week_old_panel USING (date, ba_code)
