WITH reported AS (
    SELECT farm_code, crop_code, month_start, count(*) AS n, sum(yield_mt) AS y FROM $monthly_reports GROUP BY ALL
), months AS (
    SELECT farm_code, crop_code,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM reported
    GROUP BY farm_code, crop_code
)
SELECT farm_code, crop_code, month_start, coalesce(n, 0) AS n_reports, y::DOUBLE AS yield_mt,
       100 * (y - lag(y) OVER w) / nullif(lag(y) OVER w, 0) AS mom_change_pct,
       100 * (y - lag(y, 12) OVER w) / nullif(lag(y, 12) OVER w, 0) AS yoy_change_pct,
       avg(y) OVER (w ROWS 2 PRECEDING) AS rolling_3m_avg
FROM months LEFT JOIN reported USING (farm_code, crop_code, month_start)
WINDOW w AS (PARTITION BY farm_code, crop_code ORDER BY month_start)
