-- The line through every six successive points of a series, at x = 0 to 5.
SELECT farm, crop, last_place, max(month_start) AS last_month, min(age) = 1 AS is_latest, a, b,
       stddev_pop(y - a - b * x) AS spread
FROM (
    SELECT *, place + 5 - x AS last_place, regr_intercept(y, x) OVER six AS a, regr_slope(y, x) OVER six AS b
    FROM (SELECT *, unnest(range(6)) AS x FROM $series_points)
    WINDOW six AS (PARTITION BY farm, crop, place + 5 - x)
)
GROUP BY farm, crop, last_place, a, b
HAVING count(*) = 6
