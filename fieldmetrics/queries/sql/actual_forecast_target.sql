SELECT month_start, if(is_past, y, NULL) AS actual_mt, if(is_past, y, ahead) AS forecast_mt, t AS target_mt
FROM (SELECT make_date(2025, range, 1) AS month_start, range <= 3 AS is_past FROM range(1, 7))
LEFT JOIN (SELECT month_start, sum(yield_c) / 100 AS y, sum(target_c) / 100 AS t FROM $monthly_reports GROUP BY ALL)
USING (month_start)
LEFT JOIN (SELECT month_start, sum(forecast_mt) AS ahead FROM $crop_forecast GROUP BY ALL) USING (month_start)
