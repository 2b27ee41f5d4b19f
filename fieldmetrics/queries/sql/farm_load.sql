WITH checked AS (
    SELECT *, [nullif(trim(text, ' '), '') FOR text IN [area_ha, gis_lat, gis_lng]] AS numbers, CASE
        WHEN farm_code IS NULL OR farm_name IS NULL OR state IS NULL THEN 'missing'
        WHEN length(farm_code) > 10 OR length(farm_name) > 100 OR length(state) > 50 OR length(region) > 50
            THEN 'too_long'
        WHEN NOT list_bool_and([regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?') FOR text IN numbers])
            THEN 'not_number'
        WHEN list_count(numbers) > list_count([try_cast(numbers[1] AS DECIMAL(8, 2)),
                try_cast(numbers[2] AS DECIMAL(9, 6)), try_cast(numbers[3] AS DECIMAL(9, 6))])
            OR established_yr NOT BETWEEN -32768 AND 32767 THEN 'out_of_range'
        WHEN farm_code IN (SELECT farm_code FROM dim_farm) THEN 'code_exists'
        END AS fault
    FROM (SELECT DISTINCT * FROM farm_inbox)
), decided AS (
    SELECT *, row_number() OVER (PARTITION BY farm_code, fault ORDER BY received_at, submission_id) AS claim,
           coalesce(fault, if(claim = 1, 'loaded', 'code_repeated')) AS outcome
    FROM checked
)
SELECT submission_id, farm_code, outcome,
       (SELECT coalesce(max(farm_id), 0) FROM dim_farm)
       + row_number() OVER (ORDER BY received_at, submission_id) AS farm_id,
       numbers[1]::DECIMAL(8, 2)::DOUBLE AS area_ha, coalesce(is_active, true) AS is_active
FROM decided
WHERE outcome = 'loaded'
UNION ALL
SELECT submission_id, farm_code, outcome, NULL, NULL, NULL FROM decided WHERE outcome != 'loaded'
