-- Harvest reports with a known day, farm and crop. DuckDB divides decimals as doubles, so exact ratios use whole
-- hundredths (the _c columns): integer division keeps one digit more than is wanted, and that decimal is rounded.
SELECT r.*, d.* EXCLUDE (date_id), farm_code, farm_name, state, region, crop_code, crop_name, crop_type,
       target_yield_mt_ha, (yield_mt * 100)::BIGINT AS yield_c, (target_yield_mt * 100)::BIGINT AS target_c,
       CASE WHEN area_harvested_ha > 0
            THEN round((10000 * yield_c // (area_harvested_ha * 100)::BIGINT) * 0.0001, 3) END AS per_ha,
       CASE WHEN target_c > 0 THEN round((100000 * yield_c // target_c) * 0.001, 2) END AS attainment,
       CASE WHEN attainment >= 95 THEN 'On Track' WHEN attainment >= 80 THEN 'At Risk' ELSE 'Below Target' END AS flag
FROM fact_yield r JOIN $calendar_days d USING (date_id) JOIN dim_farm USING (farm_id) JOIN dim_crop USING (crop_id)
