-- uses: current_weather
SELECT * EXCLUDE (ingested_at) FROM current_weather
