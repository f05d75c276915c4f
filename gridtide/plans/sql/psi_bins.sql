-- uses: stability_bins
SELECT feature, bin, lower_edge, upper_edge, n_reference, n_current, contribution
FROM stability_bins
WHERE report = 'bins'
