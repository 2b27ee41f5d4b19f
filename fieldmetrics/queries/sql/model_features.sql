WITH complete AS (
    SELECT * FROM $observations
    WHERE crop IS NOT NULL AND yield_mt + fertilizer_kg_ha + labour_mandays_ha + rainfall_mm + month IS NOT NULL
), cells AS (
    SELECT obs_id, unnest(['fertilizer_kg_ha', 'labour_mandays_ha', 'rainfall_mm', 'month']) AS feature,
           unnest([fertilizer_kg_ha, labour_mandays_ha, rainfall_mm, month]) AS raw_value
    FROM complete
    UNION ALL
    SELECT obs_id, 'crop_' || level, (crop = level)::DOUBLE
    FROM complete, (SELECT DISTINCT crop AS level FROM complete ORDER BY level OFFSET 1)
)
SELECT *, if(min(raw_value) OVER f < max(raw_value) OVER f,
             (raw_value - avg(raw_value) OVER f) / stddev_pop(raw_value) OVER f, 0) AS z_value
FROM cells
WINDOW f AS (PARTITION BY feature)
