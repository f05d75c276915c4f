-- uses: measure_pivot
WITH series_days AS (
    SELECT date, ba_code, count(*) FILTER (logged) AS n_logged, bool_or(NOT logged) AS in_panel
    FROM (SELECT date, ba_code, true AS logged FROM prediction_log
          UNION ALL
          SELECT date, ba_code, false FROM measure_pivot)
    WHERE date >= (SELECT min(date) FROM prediction_log)
    GROUP BY ALL
)
SELECT date,
       count(*) FILTER (in_panel AND n_logged > 0) AS n_matched,
       count(*) FILTER (n_logged = 0) AS n_unpredicted,
       count(*) FILTER (NOT in_panel) AS n_awaiting,
       CAST(sum(n_logged) - count(*) FILTER (n_logged > 0) AS BIGINT) AS n_surplus
FROM series_days
GROUP BY date
