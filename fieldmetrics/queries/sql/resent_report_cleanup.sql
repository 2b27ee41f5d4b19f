SELECT yield_id, first(yield_id) OVER newest_first AS kept_yield_id, count(*) OVER versions AS n_versions,
       (first(yield_mt) OVER newest_first - yield_mt)::DOUBLE AS yield_change_mt
FROM fact_yield
WINDOW versions AS (PARTITION BY date_id, farm_id, crop_id, period_type, area_planted_ha, area_harvested_ha,
                                 target_yield_mt, rainfall_mm, avg_temp_c),
       newest_first AS (versions ORDER BY created_at DESC NULLS LAST, yield_id DESC)
QUALIFY yield_id != kept_yield_id
