-- uses: demand_payload_rows
SELECT respondent,
       CASE WHEN ba_code IS NULL THEN 'unregistered'
            WHEN type NOT IN ('D', 'DF') THEN 'other_type'
            WHEN timezone = feed_timezone THEN 'kept'
            ELSE 'other_zone' END AS outcome,
       count(*) AS n_entries,
       count(value) AS n_values,
       min(period) AS first_period,
       max(period) AS last_period
FROM demand_payload_rows LEFT JOIN balancing_authorities ON ba_code = respondent
GROUP BY ALL
