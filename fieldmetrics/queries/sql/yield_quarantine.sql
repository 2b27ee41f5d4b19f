WITH submissions AS $yield_submissions,
numbers AS (
    SELECT submission_id, column_name, nullif(trim(typed, ' '), '') AS text,
           CASE column_name WHEN 'rainfall_mm' THEN 100000 WHEN 'avg_temp_c' THEN 1000
                ELSE if(column_name LIKE 'area%', 1000000, 100000000) END AS bound
    FROM submissions UNPIVOT INCLUDE NULLS (typed FOR column_name IN (
        area_planted_ha, area_harvested_ha, yield_mt, target_yield_mt, rainfall_mm, avg_temp_c))
), verdicts AS (
    SELECT submission_id, column_name, CASE
        WHEN text IS NULL THEN if(column_name = 'yield_mt', 'missing', NULL)
        WHEN NOT regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?') THEN 'not_number'
        WHEN coalesce(abs(try_cast(text AS DECIMAL(30, 2))) >= bound, true) THEN 'out_of_range' END AS broken_rule
    FROM numbers
    UNION ALL
    SELECT submission_id,
           unnest(['date_id', 'farm_id', 'crop_id', 'period_type', 'data_source', 'yield_per_ha', 'attainment_pct']),
           unnest([
               CASE WHEN date_id IS NULL THEN 'missing'
                    WHEN date_id NOT IN (SELECT date_id FROM $calendar_days) THEN 'unknown' END,
               CASE WHEN farm_id IS NULL THEN 'missing'
                    WHEN farm_id NOT IN (SELECT farm_id FROM dim_farm) THEN 'unknown' END,
               CASE WHEN crop_id IS NULL THEN 'missing'
                    WHEN crop_id NOT IN (SELECT crop_id FROM dim_crop) THEN 'unknown' END,
               CASE WHEN period_type IS NULL THEN 'missing'
                    WHEN period_type NOT IN ('DAILY', 'WEEKLY', 'MONTHLY') THEN 'not_allowed' END,
               CASE WHEN length(data_source) > 40 THEN 'too_long' END,
               CASE WHEN abs(per_ha) >= 100000 THEN 'out_of_range' END,
               CASE WHEN abs(attainment) >= 10000 THEN 'out_of_range' END])
    FROM submissions
)
SELECT * FROM verdicts WHERE broken_rule IS NOT NULL
