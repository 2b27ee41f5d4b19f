WITH typed AS (
    SELECT *, [nullif(trim(text, ' '), '') FOR text IN [planned_qty, actual_qty, unit_cost_ngn]] AS numbers,
           try_cast(numbers[1] AS DECIMAL(12, 2)) AS planned, try_cast(numbers[2] AS DECIMAL(12, 2)) AS actual,
           try_cast(numbers[3] AS DECIMAL(10, 2)) AS price, round(actual::DECIMAL(24, 2) * price, 2) AS cost,
           CASE WHEN planned > 0
                THEN round((100000 * (actual * 100)::BIGINT // (planned * 100)::BIGINT) * 0.001, 2) END AS pct
    FROM (SELECT DISTINCT * FROM input_inbox)
), decided AS (
    SELECT *, CASE
        WHEN date_id IS NULL OR farm_id IS NULL OR crop_id IS NULL OR input_id IS NULL THEN 'missing'
        WHEN date_id NOT IN (SELECT date_id FROM $calendar_days) OR farm_id NOT IN (SELECT farm_id FROM dim_farm)
            OR crop_id NOT IN (SELECT crop_id FROM dim_crop) OR input_id NOT IN (SELECT input_id FROM dim_input_type)
            THEN 'unknown'
        WHEN NOT list_bool_and([regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?') FOR text IN numbers])
            THEN 'not_number'
        WHEN list_count(numbers) > list_count([planned, actual, price]) OR abs(cost) >= 1000000000000
            OR abs(pct) >= 10000 THEN 'out_of_range'
        ELSE 'loaded' END AS outcome
    FROM typed
)
SELECT submission_id, outcome,
       (SELECT coalesce(max(input_usage_id), 0) FROM fact_inputs)
       + row_number() OVER (ORDER BY received_at, submission_id) AS input_usage_id,
       planned::DOUBLE AS planned_qty, actual::DOUBLE AS actual_qty, price::DOUBLE AS unit_cost_ngn,
       cost::DOUBLE AS total_cost_ngn, pct::DOUBLE AS utilisation_pct
FROM decided
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT submission_id, outcome FROM decided WHERE outcome != 'loaded'
