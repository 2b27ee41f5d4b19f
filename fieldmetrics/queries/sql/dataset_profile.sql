-- The total is exact in billionths; a half rounds up only from an odd whole part.
SELECT n_records, first_month, last_month, n_farms,
       (SELECT coalesce(string_agg(crop, ', ' ORDER BY first_id), '')
        FROM (SELECT crop, min(obs_id) AS first_id FROM farm_panel GROUP BY crop)) AS crops,
       (sign(total) * ((abs(total) + 499999999 + abs(total) // 1000000000 % 2) // 1000000000))::DOUBLE
           AS total_yield_mt,
       format('{:,}', total_yield_mt::BIGINT) AS total_yield_text, missing_cells
FROM (
    SELECT count(*) AS n_records, strftime(min(obs_date), '%b %Y') AS first_month,
           strftime(max(obs_date), '%b %Y') AS last_month, count(DISTINCT farm) AS n_farms,
           coalesce(sum((yield_mt::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT), 0) AS total,
           14 * count(*) - 4 * count(obs_date) - count(farm) - count(crop) - count(yield_mt) - count(fertilizer_kg_ha)
           - count(labour_mandays_ha) - count(rainfall_mm) - count(area_planted_ha) - count(target_yield_mt)
           - count(attainment_pct) - count(yield_per_ha) AS missing_cells
    FROM $observations
)
