SELECT row_number() OVER (ORDER BY first_run, week_start_date, farm_name, crop_name) AS summary_id,
       week_start_date, farm_name, crop_name, y / 100 AS week_yield_mt, t / 100 AS week_target_mt,
       round((10000 * y // nullif(t, 0))::BIGINT * 0.01, 1)::DOUBLE AS attainment_pct,
       CASE WHEN 100 * y // nullif(t, 0) >= 95 THEN 'On Track' WHEN 100 * y // nullif(t, 0) >= 80 THEN 'At Risk'
            ELSE 'Below Target' END AS performance_flag,
       run_at AS refreshed_at
FROM (
    SELECT *, min(run_no) OVER same_key AS first_run
    FROM $weekly_runs
    WINDOW same_key AS (PARTITION BY week_start_date, farm_name, crop_name)
    QUALIFY run_no = max(run_no) OVER same_key
)
