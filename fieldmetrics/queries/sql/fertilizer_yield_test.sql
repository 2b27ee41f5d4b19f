SELECT if(level = 3, 'all', 'crop') AS scope, if(level = 3, 'All Crops', crop) AS crop, n, r, p_value,
       p_value < 0.05 AS significant
FROM $fertilizer_lines
WHERE level = 3 OR level = 2 AND crop IS NOT NULL
