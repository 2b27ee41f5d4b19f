WITH RECURSIVE rolled AS (
    SELECT farm, crop, max(month_start) AS last_month, 0 AS step, list(y ORDER BY place) AS recent
    FROM $series_points
    WHERE age <= 6
    GROUP BY farm, crop
    HAVING count(*) = 6
    UNION ALL
    SELECT farm, crop, last_month, step + 1,
           recent[2:] || [list_avg(recent) + 3.5 * list_sum([(x - 2.5) * recent[x + 1] FOR x IN range(6)]) / 17.5]
    FROM rolled
    WHERE step < 6
)
SELECT farm, crop, step, (last_month + INTERVAL (step) MONTH)::DATE AS month_start, recent[6] AS forecast_mt
FROM rolled
WHERE step > 0
