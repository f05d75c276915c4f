WITH requests AS (
    SELECT 'demand' AS feed, ba_code, feed_timezone AS timezone,
           CAST(NULL AS DOUBLE) AS weather_lat, CAST(NULL AS DOUBLE) AS weather_lon,
           DATE '2025-07-04' AS end_date,
           (SELECT max(period) FROM demand_readings WHERE respondent = ba_code) AS last_date
    FROM balancing_authorities
    WHERE feed_timezone IS NOT NULL
    UNION ALL
    SELECT 'weather', ba_code, weather_iana_tz, weather_lat, weather_lon, DATE '2025-07-05',
           (SELECT max(date) FROM weather_readings AS stored WHERE stored.ba_code = tracked.ba_code)
    FROM balancing_authorities AS tracked
    WHERE weather_lat IS NOT NULL AND weather_lon IS NOT NULL
)
SELECT feed, if(feed = 'weather', 'archive', NULL) AS endpoint, ba_code, timezone,
       if(feed = 'demand', 'D,DF', NULL) AS types, weather_lat, weather_lon,
       CASE WHEN last_date IS NULL THEN DATE '2019-01-01'
            WHEN end_date - last_date > 15 THEN last_date + 1
            ELSE end_date - 14 END AS start_date,
       end_date,
       CASE WHEN last_date IS NULL THEN 'history'
            WHEN end_date - last_date > 15 THEN 'catch_up'
            ELSE 'window' END AS reason
FROM requests
UNION ALL
SELECT feed, 'forecast', ba_code, timezone, NULL, weather_lat, weather_lon,
       DATE '2025-07-05', DATE '2025-07-11', 'week_ahead'
FROM requests
WHERE feed = 'weather'
