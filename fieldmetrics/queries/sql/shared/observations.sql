-- The panel with non-finite values as null, and its rounded row ratios.
SELECT *, round_even(yield_mt / nullif(target_yield_mt, 0) * 100 * 10, 0) / 10 + 0 AS attainment_pct,
       round_even(yield_mt / nullif(area_planted_ha, 0) * 100, 0) / 100 + 0 AS yield_per_ha,
       CASE WHEN rainfall_mm > 0 AND rainfall_mm <= 350
            THEN len([edge FOR edge IN [0, 60, 90, 120, 160, 200] IF edge < rainfall_mm])::INT END AS band_order,
       ['<60mm', '60-90', '90-120', '120-160', '160-200', '200+'][band_order] AS rainfall_bin
FROM (
    SELECT obs_id, obs_date, farm, crop, area_planted_ha,
           year(obs_date)::INT AS year, month(obs_date)::INT AS month, 'Q' || quarter(obs_date) AS quarter,
           CASE WHEN isfinite(yield_mt) THEN yield_mt END AS yield_mt,
           CASE WHEN isfinite(fertilizer_kg_ha) THEN fertilizer_kg_ha END AS fertilizer_kg_ha,
           CASE WHEN isfinite(labour_mandays_ha) THEN labour_mandays_ha END AS labour_mandays_ha,
           CASE WHEN isfinite(rainfall_mm) THEN rainfall_mm END AS rainfall_mm,
           CASE WHEN isfinite(target_yield_mt) THEN target_yield_mt END AS target_yield_mt
    FROM farm_panel
)
