-- The newest wanted page entry of each demand key.
-- uses: demand_payload_rows
SELECT period, respondent, type, value, fetched_at AS ingested_at
FROM demand_payload_rows
JOIN balancing_authorities ON ba_code = respondent AND feed_timezone = timezone
WHERE type IN ('D', 'DF')
QUALIFY row_number() OVER (
    PARTITION BY respondent, type, period ORDER BY fetched_at DESC, value DESC NULLS LAST) = 1
