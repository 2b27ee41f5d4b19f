WITH latest AS (
    SELECT farm_name, crop_name, sum(yield_mt)::DOUBLE AS y,
           6 - row_number() OVER (PARTITION BY farm_name, crop_name ORDER BY month_start DESC) AS x
    FROM $monthly_reports
    WHERE year < 2025
    GROUP BY farm_name, crop_name, month_start
    QUALIFY x >= 0
), forecasts AS (
    SELECT farm_name, crop_name, 3 * regr_intercept(y, x) + (6 + 7 + 8) * regr_slope(y, x) AS forecast_mt
    FROM latest
    GROUP BY ALL
    HAVING count(*) = 6
), totals AS (
    SELECT farm_name, crop_name, sum(yield_c) AS y, nullif(sum(target_c), 0) AS t
    FROM $monthly_reports
    WHERE quarter_str = 'Q1 2025'
    GROUP BY ALL
)
SELECT farm_name, crop_name, y / 100 AS total_yield_mt, 100 * y / t AS attainment_pct,
       if(attainment_pct > 100, 100, attainment_pct) AS progress_pct,
       CASE WHEN 100 * y // t >= 95 THEN 'On Track' WHEN 100 * y // t >= 80 THEN 'At Risk'
            ELSE 'Below Target' END AS status,
       forecast_mt, if(forecast_mt > 1e-6, 100 * (y / 100 - forecast_mt) / forecast_mt, NULL) AS variance_pct
FROM totals LEFT JOIN forecasts USING (farm_name, crop_name)
