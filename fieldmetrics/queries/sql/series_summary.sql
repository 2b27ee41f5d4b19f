SELECT farm, crop, count(*) AS n, min(month_start) AS first_month, max(month_start) AS last_month,
       datediff('month', first_month, last_month) + 1 - n AS gap_months, avg(y) AS mean_yield,
       stddev_samp(y) AS std_yield, min(y) AS min_yield, max(y) AS max_yield
FROM $series_points
GROUP BY farm, crop
