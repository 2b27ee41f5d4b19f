WITH choices AS (
    SELECT unnest(['crop', 'farm', 'farm_crop']) AS slice_name, unnest(['Maize', NULL, 'Maize']) AS crop,
           unnest([NULL, first_farm, first_farm]) AS farm
    FROM (SELECT arg_min(farm_name, farm_code) AS first_farm FROM dim_farm)
), amounts AS (
    SELECT 'yield' AS card, quarter_str, farm_name, crop_name, yield_mt::DECIMAL(38, 4) AS part, NULL AS whole
    FROM $monthly_reports
    UNION ALL SELECT 'revenue', quarter_str, farm_name, crop_name, yield_mt * price, NULL FROM $priced_reports
    UNION ALL SELECT 'utilisation', quarter_str, farm_name, crop_name, actual_cost, planned_cost FROM $known_bookings
              WHERE planned_cost + actual_cost IS NOT NULL
    UNION ALL SELECT 'completeness', quarter_str, farm_name, crop_name, (yield_id IS NOT NULL)::INT, 1 FROM $audit_slots
), figures AS (
    SELECT slice_name, card, quarter_str,
           CASE card WHEN 'yield' THEN sum(part)::DOUBLE WHEN 'revenue' THEN sum(part) / 1000000
                     ELSE 100 * sum(part) / nullif(sum(whole), 0) END AS figure
    FROM choices JOIN amounts ON crop_name = coalesce(crop, crop_name) AND farm_name = coalesce(farm, farm_name)
    GROUP BY slice_name, card, quarter_str
)
SELECT slice_name, card, max(figure) FILTER (quarter_str = 'Q1 2025') AS headline,
       CASE card WHEN 'utilisation' THEN headline - 100
                 WHEN 'completeness' THEN headline - max(figure) FILTER (quarter_str = 'Q1 2023')
                 ELSE 100 * headline / nullif(max(figure) FILTER (quarter_str = 'Q4 2024'), 0) - 100 END AS delta
FROM (SELECT slice_name, unnest(['yield', 'revenue', 'utilisation', 'completeness']) AS card FROM choices)
LEFT JOIN figures USING (slice_name, card)
GROUP BY slice_name, card
