-- The bins of every comparison that has values on both sides and at least three edges.
-- uses: drift_samples
WITH sorted AS (
    SELECT report, subject, feature, value,
           row_number() OVER (PARTITION BY report, subject, feature ORDER BY value) - 1 AS place,
           lead(value, 1, value) OVER (PARTITION BY report, subject, feature ORDER BY value) AS above,
           count(*) OVER (PARTITION BY report, subject, feature) - 1 AS last_place
    FROM drift_samples
    WHERE is_reference AND value IS NOT NULL
), edges AS (
    SELECT DISTINCT report, subject, feature,
           value + (above - value) * ((last_place * decile % 10) / 10) AS edge
    FROM (SELECT *, unnest(range(11)) AS decile FROM sorted)
    WHERE place = last_place * decile // 10
), bins AS (
    SELECT report, subject, feature,
           CAST(row_number() OVER ascending - 1 AS INTEGER) AS bin,
           CASE WHEN lag(edge) OVER ascending IS NOT NULL THEN edge END AS lower_edge,
           CASE WHEN lead(edge, 2) OVER ascending IS NOT NULL
                THEN lead(edge) OVER ascending END AS upper_edge
    FROM edges
    WINDOW ascending AS (PARTITION BY report, subject, feature ORDER BY edge)
    QUALIFY lead(edge) OVER ascending IS NOT NULL
        AND count(*) OVER (PARTITION BY report, subject, feature) >= 3
), counted AS (
    SELECT report, subject, feature, bin, lower_edge, upper_edge,
           count(*) FILTER (is_reference AND inside) AS n_reference,
           count(*) FILTER (NOT is_reference AND inside) AS n_current,
           count(*) FILTER (is_reference) AS all_reference,
           count(*) FILTER (NOT is_reference) AS all_current
    FROM (SELECT *, coalesce(value >= lower_edge, true) AND coalesce(value < upper_edge, true) AS inside
          FROM bins JOIN drift_samples USING (report, subject, feature)
          WHERE value IS NOT NULL)
    GROUP BY ALL
)
SELECT *,
       n_reference / all_reference + 1e-6 AS expected,
       n_current / all_current + 1e-6 AS seen,
       (seen - expected) * ln(seen / expected) AS contribution
FROM counted
WHERE all_current > 0
