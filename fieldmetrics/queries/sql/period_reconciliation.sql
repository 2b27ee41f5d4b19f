SELECT farm_code, crop_code, month_start, n_daily, n_weekly, n_monthly, d / 100 AS daily_mt, w / 100 AS weekly_mt,
       m / 100 AS monthly_mt, 100 * (d - m) / nullif(m, 0) AS daily_diff_pct,
       100 * (w - m) / nullif(m, 0) AS weekly_diff_pct
FROM (
    SELECT farm_code, crop_code, month_start,
           count(*) FILTER (period_type = 'DAILY') AS n_daily, sum(yield_c) FILTER (period_type = 'DAILY') AS d,
           count(*) FILTER (period_type = 'WEEKLY') AS n_weekly, sum(yield_c) FILTER (period_type = 'WEEKLY') AS w,
           count(*) FILTER (period_type = 'MONTHLY') AS n_monthly, sum(yield_c) FILTER (period_type = 'MONTHLY') AS m
    FROM $known_reports
    GROUP BY ALL
)
WHERE n_daily > 0 OR n_weekly > 0
