-- uses: aged_readings
WITH versions AS (
    SELECT respondent, type, period, ingested_at, age_days, max(value) AS value
    FROM aged_readings
    GROUP BY ALL
), compared AS (
    SELECT type, age_days, value, row_number() OVER key_order AS version,
           lag(value) OVER key_order AS previous
    FROM versions
    WINDOW key_order AS (PARTITION BY respondent, type, period ORDER BY ingested_at)
)
SELECT type, age_days,
       count(*) AS n_versions,
       count(*) FILTER (version = 1) AS n_first,
       count(*) FILTER (version > 1 AND value IS DISTINCT FROM previous) AS n_revisions,
       avg(abs(value - previous)) FILTER (value != previous) AS mean_abs_change
FROM compared
GROUP BY ALL
