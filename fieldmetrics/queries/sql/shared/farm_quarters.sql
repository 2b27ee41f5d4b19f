SELECT year, quarter_str, quarter_no, farm_name, crop_name, sum(yield_mt) AS total,
       round((10000 * sum(yield_c) // nullif(sum(target_c), 0))::BIGINT * 0.01, 1) AS pct
FROM $monthly_reports
GROUP BY ALL
