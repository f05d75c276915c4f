-- The population stability index of every comparison.
-- uses: drift_samples, stability_bins
SELECT * EXCLUDE (total), coalesce(total, 0) AS psi, psi > 0.2 AS drifted
FROM (SELECT report, subject, feature,
             count(value) FILTER (is_reference) AS n_reference,
             count(value) FILTER (NOT is_reference) AS n_current
      FROM drift_samples
      GROUP BY ALL)
LEFT JOIN (SELECT report, subject, feature, sum(contribution) AS total
           FROM stability_bins
           GROUP BY ALL) USING (report, subject, feature)
