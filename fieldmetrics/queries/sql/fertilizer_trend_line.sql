SELECT point_no::INT AS point_no, min_x + (max_x - min_x) * point_no / 99 AS x, intercept + slope * x AS y_hat,
       slope, intercept, r
FROM (SELECT *, unnest(range(100)) AS point_no FROM $fertilizer_lines WHERE level = 3 AND min_x < max_x)
