SELECT farm, crop, n, if(n > 2, slope, NULL) AS slope, if(n > 2, intercept, NULL) AS intercept, if(n > 2, r, NULL) AS r,
       CASE WHEN n > 2
            THEN sqrt(if(abs(r) < 1 - 2e-15, 1 - r * r, 0) * variance_ratio / (n - 2)) END AS slope_stderr, p_value
FROM $fertilizer_lines
WHERE level = 0 AND farm IS NOT NULL AND crop IS NOT NULL
