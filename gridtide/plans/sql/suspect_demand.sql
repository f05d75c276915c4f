-- uses: measure_pivot
WITH with_past AS (
    SELECT date, ba_code, demand_mwh,
           list(demand_mwh) OVER (
               PARTITION BY ba_code ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
           ) AS past,
           list_median([value / 2 FOR value IN past IF value > 0]) * 2 AS usual
    FROM measure_pivot
    WHERE demand_mwh IS NOT NULL
)
SELECT date, ba_code, demand_mwh,
       CASE WHEN demand_mwh <= 0 THEN 'not_positive'
            WHEN past[-1] = demand_mwh AND past[-2] = demand_mwh THEN 'stuck'
            WHEN demand_mwh > usual * 1.5 THEN 'spike'
            WHEN demand_mwh * 1.5 < usual THEN 'dip' END AS reason
FROM with_past
WHERE reason IS NOT NULL
