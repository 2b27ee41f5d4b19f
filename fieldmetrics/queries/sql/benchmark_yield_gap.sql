SELECT year, farm_code, crop_code, area::DOUBLE AS harvested_ha, total / area AS yield_per_ha,
       benchmark::DOUBLE AS benchmark_mt_ha,
       CASE WHEN benchmark > 0 THEN 100 * total / area / benchmark END AS pct_of_benchmark,
       (benchmark * area - total)::DOUBLE AS gap_mt
FROM (
    SELECT year, farm_code, crop_code, target_yield_mt_ha AS benchmark, sum(area_harvested_ha) AS area,
           sum(yield_mt) AS total
    FROM $monthly_reports
    WHERE area_harvested_ha > 0
    GROUP BY ALL
)
