-- Sums are exact. A half is exact in a double too, so dividing them as doubles leaves every tie a tie.
SELECT year, quarter, farm, crop,
       round_even(coalesce(sum(yield_mt::VARCHAR::DECIMAL(38, 18)), 0)::VARCHAR::DOUBLE, 0) + 0 AS total_yield,
       round_even(sum(round(yield_per_ha * 100)) / nullif(count(yield_per_ha), 0), 0) / 100 + 0 AS avg_yield_ha,
       round_even(sum(round(attainment_pct * 10)) / nullif(count(attainment_pct), 0), 0) / 10 + 0 AS avg_attainment,
       avg(fertilizer_kg_ha) AS avg_fertilizer, avg(rainfall_mm) AS avg_rainfall
FROM $observations
WHERE obs_date IS NOT NULL AND farm IS NOT NULL AND crop IS NOT NULL
GROUP BY ALL
