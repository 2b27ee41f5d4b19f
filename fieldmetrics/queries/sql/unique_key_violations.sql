SELECT check_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'farm_code' AS check_name, farm_code AS key_value FROM dim_farm
    UNION ALL SELECT 'farm_code', farm_code FROM (SELECT DISTINCT * FROM farm_inbox)
    UNION ALL SELECT 'farm_name', farm_name FROM dim_farm
    UNION ALL SELECT 'crop_name', crop_name FROM dim_crop
    UNION ALL SELECT 'yield_grain', concat_ws('|', date_id, farm_id, crop_id, period_type) FROM fact_yield
    UNION ALL SELECT 'input_grain', concat_ws('|', date_id, farm_id, crop_id, input_id) FROM fact_inputs
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
