-- uses: weather_staging
SELECT date, ba_code, temp_mean_c,
       if(temp_mean_c > 18, 0, 18 - temp_mean_c) AS heating_degree_days,
       if(temp_mean_c < 18, 0, temp_mean_c - 18) AS cooling_degree_days
FROM weather_staging
