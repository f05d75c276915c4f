-- uses: stability_indexes
SELECT TRY_CAST(subject AS DATE) AS check_date, feature, n_reference, n_current, psi, drifted
FROM stability_indexes
WHERE report = 'monthly'
