-- uses: current_demand, fetched_demand
SELECT *
FROM (SELECT *, 'old' AS origin FROM current_demand UNION ALL SELECT *, 'new' FROM fetched_demand)
QUALIFY row_number() OVER (
    PARTITION BY respondent, type, period ORDER BY ingested_at DESC, origin = 'new' DESC) = 1
