SELECT year, crop, coalesce(sum(yield_mt), 0) AS total_yield, avg(attainment_pct) AS avg_attainment
FROM $observations
WHERE obs_date IS NOT NULL AND crop IS NOT NULL
GROUP BY ALL
