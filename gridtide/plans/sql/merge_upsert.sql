-- uses: current_weather, fetched_weather
SELECT date, ba_code, stored.temp_max_c, stored.temp_min_c,
       if(batch.date IS NULL, stored.temp_mean_c, batch.temp_mean_c) AS temp_mean_c,
       coalesce(batch.ingested_at, stored.ingested_at) AS ingested_at,
       CASE WHEN batch.date IS NULL THEN 'kept'
            WHEN stored.date IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM current_weather AS stored FULL JOIN fetched_weather AS batch USING (date, ba_code)
