SELECT ba_code,
       nullif(ba_name, '') AS ba_name,
       nullif(feed_timezone, '') AS feed_timezone,
       nullif(weather_city, '') AS weather_city,
       weather_lat,
       weather_lon,
       nullif(weather_iana_tz, '') AS weather_iana_tz
FROM balancing_authorities
