WITH totals AS (
    SELECT quarter_str, quarter_no, ['farm_crop', 'farm', 'crop', 'all'][grouping(farm_name, crop_name) + 1] AS scope,
           coalesce(farm_name, 'All Subsidiaries') AS farm, coalesce(crop_name, 'All Crops') AS crop,
           sum(yield_c) AS y, sum(target_c) AS t
    FROM $monthly_reports
    GROUP BY quarter_str, quarter_no, CUBE (farm_name, crop_name)
)
SELECT q.quarter_str, q.scope, q.farm AS farm_name, q.crop AS crop_name, q.y / 100 AS total_yield_mt,
       q.t / 100 AS total_target_mt, 100 * q.y / nullif(q.t, 0) AS attainment_pct, p.y / 100 AS prev_yield_mt,
       100 * (q.y - p.y) / nullif(p.y, 0) AS change_pct
FROM totals q
LEFT JOIN totals p ON p.scope = q.scope AND p.farm = q.farm AND p.crop = q.crop AND p.quarter_no = q.quarter_no - 1
