WITH latest AS (
    SELECT crop_name, month_start, sum(yield_mt)::DOUBLE AS y,
           6 - row_number() OVER (PARTITION BY crop_name ORDER BY month_start DESC) AS x
    FROM $monthly_reports
    WHERE day <= DATE '2025-03-31'
    GROUP BY crop_name, month_start
    QUALIFY x >= 0
), fits AS (
    SELECT crop_name, max(month_start) AS last_month, a, b, stddev_pop(y - a - b * x) AS spread
    FROM latest
    JOIN (
        SELECT crop_name, regr_intercept(y, x) AS a, regr_slope(y, x) AS b FROM latest GROUP BY ALL HAVING count(*) = 6
    ) USING (crop_name)
    GROUP BY ALL
)
SELECT crop_name, step, (last_month + INTERVAL (step) MONTH)::DATE AS month_start, a + b * (5 + step) AS forecast_mt,
       forecast_mt - 1.96 * spread AS ci_lower, forecast_mt + 1.96 * spread AS ci_upper
FROM (SELECT *, unnest([1, 2, 3]) AS step FROM fits)
