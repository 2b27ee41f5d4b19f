SELECT quarter_str, crop_name, sum(yield_c) / 100 AS total_yield_mt,
       100 * sum(yield_c) / nullif(sum(sum(yield_c)) OVER (PARTITION BY quarter_str), 0) AS share_pct
FROM $monthly_reports
GROUP BY quarter_str, crop_name
