-- uses: training_split
WITH counts AS (
    SELECT feature, category,
           count(*) FILTER (split = 'train') AS n_train_rows,
           count(*) FILTER (split = 'valid') AS n_valid_rows
    FROM (SELECT split, unnest(['ba_code', 'holiday_name']) AS feature,
                 unnest([ba_code, holiday_name]) AS category
          FROM training_split)
    GROUP BY ALL
)
SELECT feature, category,
       CASE WHEN n_train_rows > 0 THEN CAST(row_number() OVER (
           PARTITION BY feature, n_train_rows > 0 ORDER BY category) - 1 AS INTEGER) END AS code,
       n_train_rows, n_valid_rows
FROM counts
