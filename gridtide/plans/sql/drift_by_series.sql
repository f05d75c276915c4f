-- uses: stability_indexes
SELECT subject AS ba_code, feature, n_reference, n_current, psi, drifted
FROM stability_indexes
WHERE report = 'by series'
