SELECT week_start_date, farm_name, crop_name, y / 100 AS week_yield_mt, t / 100 AS week_target_mt,
       round((10000 * y // nullif(t, 0))::BIGINT * 0.01, 1)::DOUBLE AS attainment_pct,
       CASE WHEN 100 * y // nullif(t, 0) >= 95 THEN 'On Track' WHEN 100 * y // nullif(t, 0) >= 80 THEN 'At Risk'
            ELSE 'Below Target' END AS performance_flag,
       earlier.week_yield_mt AS old_yield_mt,
       CASE WHEN summary_id IS NULL THEN 'inserted'
            WHEN earlier.week_yield_mt = y / 100 AND earlier.week_target_mt IS NOT DISTINCT FROM t / 100
                THEN 'unchanged'
            ELSE 'corrected' END AS merge_action
FROM (
    SELECT week_start_date, farm_name, crop_name, sum(yield_c) AS y, sum(target_c) AS t
    FROM $known_reports
    WHERE period_type = 'WEEKLY'
    GROUP BY ALL
)
LEFT JOIN $weekly_kpi_refresh earlier USING (week_start_date, farm_name, crop_name)
