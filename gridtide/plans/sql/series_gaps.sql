-- uses: measure_pivot
WITH every_day AS (
    SELECT ba_code,
           CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM measure_pivot
    GROUP BY ba_code
), gap_days AS (
    SELECT ba_code, date, measure_pivot.date IS NULL AS absent,
           date - CAST(row_number() OVER (PARTITION BY ba_code ORDER BY date) AS INTEGER) AS run
    FROM every_day LEFT JOIN measure_pivot USING (ba_code, date)
    WHERE demand_mwh IS NULL
)
SELECT ba_code, min(date) AS start_date, max(date) AS end_date,
       CAST(count(*) AS INTEGER) AS n_days,
       CAST(count(*) FILTER (absent) AS INTEGER) AS n_absent
FROM gap_days
GROUP BY ba_code, run
