SELECT week_start_date, weekofyear(week_start_date)::INT AS week_num, farm_name, crop_name,
       week_yield_mt, week_target_mt, attainment_pct, performance_flag, refreshed_at,
       max(performance_flag) OVER week_before AS previous_flag,
       round(week_yield_mt - max(week_yield_mt) OVER week_before, 2) AS yield_change_mt
FROM $weekly_kpi_refresh
WINDOW week_before AS (
    PARTITION BY farm_name, crop_name ORDER BY week_start_date
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
)
