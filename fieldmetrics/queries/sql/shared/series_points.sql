SELECT *, row_number() OVER (PARTITION BY farm, crop ORDER BY month_start) AS place,
       row_number() OVER (PARTITION BY farm, crop ORDER BY month_start DESC) AS age
FROM (
    SELECT farm, crop, date_trunc('month', obs_date)::DATE AS month_start, sum(yield_mt) AS y
    FROM $observations
    WHERE farm IS NOT NULL AND crop IS NOT NULL AND obs_date IS NOT NULL AND yield_mt IS NOT NULL
    GROUP BY ALL
)
