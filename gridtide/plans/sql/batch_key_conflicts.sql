SELECT ingested_at, respondent, type, period,
       count(*) AS n_rows,
       count(DISTINCT value) + CAST(count(value) < count(*) AS BIGINT) AS n_values,
       min(value) AS min_value,
       max(value) AS max_value,
       n_values > 1 AS conflicting
FROM demand_readings
GROUP BY ingested_at, respondent, type, period
HAVING count(*) > 1
