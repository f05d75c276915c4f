-- Each distinct weather response with its four arrays, and whether they can be read together.
SELECT *,
       json_extract(document, '$.daily.time[*]') AS times,
       json_extract(document, '$.daily.temperature_2m_max[*]') AS highs,
       json_extract(document, '$.daily.temperature_2m_min[*]') AS lows,
       json_extract(document, '$.daily.temperature_2m_mean[*]') AS means,
       coalesce(json_type(document, '$.daily.time') = 'ARRAY'
            AND json_type(document, '$.daily.temperature_2m_max') = 'ARRAY'
            AND json_type(document, '$.daily.temperature_2m_min') = 'ARRAY'
            AND json_type(document, '$.daily.temperature_2m_mean') = 'ARRAY'
            AND len(times) = len(highs) AND len(times) = len(lows) AND len(times) = len(means),
           false) AS readable
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM weather_responses)
