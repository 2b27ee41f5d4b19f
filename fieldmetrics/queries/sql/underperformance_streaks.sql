WITH below AS (
    SELECT farm_code, crop_code, month_start, sum(yield_c) AS y, sum(target_c) AS t
    FROM $monthly_reports
    GROUP BY ALL
    HAVING coalesce(t, 0) = 0 OR 10 * y * sign(t) < 8 * abs(t)
), marked AS (
    SELECT *, datediff('month', lag(month_start) OVER (PARTITION BY farm_code, crop_code ORDER BY month_start),
                       month_start) IS DISTINCT FROM 1 AS starts
    FROM below
)
SELECT farm_code, crop_code, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*)::INT AS n_months, sum(y) / 100 AS total_yield_mt, sum(t) / 100 AS total_target_mt
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY farm_code, crop_code ORDER BY month_start) AS run FROM marked)
GROUP BY farm_code, crop_code, run
HAVING count(*) >= 3
