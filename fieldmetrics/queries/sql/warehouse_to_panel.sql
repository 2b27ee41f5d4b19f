SELECT month_start AS obs_date, farm_name AS farm, crop_name AS crop, y AS yield_mt,
       if(area > 0, npk / area, NULL) AS fertilizer_kg_ha, if(area > 0, labour / area, NULL) AS labour_mandays_ha,
       rain AS rainfall_mm, area::DOUBLE AS area_planted_ha, t AS target_yield_mt
FROM (
    SELECT month_start, farm_name, crop_name, sum(yield_c) / 100 AS y, sum(target_c) / 100 AS t,
           sum(area_planted_ha) AS area, avg(rainfall_mm) AS rain
    FROM $monthly_reports
    GROUP BY ALL
)
LEFT JOIN (
    SELECT month_start, farm_name, crop_name, sum(actual_qty) FILTER (input_code = 'NPK') AS npk,
           sum(actual_qty) FILTER (input_code = 'LAB') AS labour
    FROM $known_bookings
    GROUP BY ALL
) USING (month_start, farm_name, crop_name)
