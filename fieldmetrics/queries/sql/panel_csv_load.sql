WITH split AS (
    SELECT line_id, file_name, regexp_full_match(line_text || ',', '(([^",]*|"([^"]|"")*"),){9}') AS well_formed,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields,
           [nullif(field, 'NaN') FOR field IN fields[4:]] AS numbers
    FROM panel_uploads
    WHERE line_text NOT IN ('',
        'obs_date,farm,crop,yield_mt,fertilizer_kg_ha,labour_mandays_ha,rainfall_mm,area_planted_ha,target_yield_mt')
), checked AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'bad_shape'
        WHEN fields[1] IS NOT NULL AND NOT coalesce(regexp_full_match(fields[1], '\d{4}-\d\d-\d\d')
                                                    AND year(try_cast(fields[1] AS DATE)) > 0, false) THEN 'bad_date'
        WHEN NOT list_bool_and([regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?') FOR text IN numbers])
            OR numbers[5] LIKE '%.%' OR numbers[5] IS NOT NULL AND try_cast(numbers[5] AS BIGINT) IS NULL
            THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM split
)
SELECT line_id, file_name, status, fields[1]::DATE AS obs_date, fields[2] AS farm, fields[3] AS crop,
       numbers[1]::DOUBLE AS yield_mt, numbers[2]::DOUBLE AS fertilizer_kg_ha, numbers[3]::DOUBLE AS labour_mandays_ha,
       numbers[4]::DOUBLE AS rainfall_mm, numbers[5]::BIGINT AS area_planted_ha, numbers[6]::DOUBLE AS target_yield_mt
FROM checked
WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, file_name, status FROM checked WHERE status != 'ok'
