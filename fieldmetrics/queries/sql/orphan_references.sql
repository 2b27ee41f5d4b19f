WITH keyed AS (
    SELECT 'fact_yield' AS table_name, [date_id, farm_id, crop_id] AS ids FROM fact_yield
    UNION ALL SELECT 'fact_inputs', [date_id, farm_id, crop_id, input_id] FROM fact_inputs
    UNION ALL SELECT 'yield_inbox', [date_id, farm_id, crop_id] FROM (SELECT DISTINCT * FROM yield_inbox)
    UNION ALL SELECT 'input_inbox', [date_id, farm_id, crop_id, input_id] FROM (SELECT DISTINCT * FROM input_inbox)
), known AS (
    SELECT 1 AS place, date_id AS id FROM $calendar_days
    UNION ALL SELECT 2, farm_id FROM dim_farm
    UNION ALL SELECT 3, crop_id FROM dim_crop
    UNION ALL SELECT 4, input_id FROM dim_input_type
), counted AS (
    SELECT table_name, v.place, v.id, v.id IS NOT NULL AND known.id IS NULL AS orphan, count(*) AS n
    FROM (SELECT table_name, generate_subscripts(ids, 1) AS place, unnest(ids) AS id FROM keyed) v
    LEFT JOIN known ON known.place = v.place AND known.id = v.id
    GROUP BY ALL
), checks AS (
    SELECT table_name, unnest(generate_series(1, width)) AS place
    FROM (VALUES ('fact_yield', 3), ('fact_inputs', 4), ('yield_inbox', 3), ('input_inbox', 4)) t(table_name, width)
)
SELECT table_name, ['date_id', 'farm_id', 'crop_id', 'input_id'][place] AS column_name,
       coalesce(sum(n), 0)::BIGINT AS n_checked, coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (orphan), 0)::BIGINT AS n_orphans, count(*) FILTER (orphan) AS n_orphan_values,
       first(id ORDER BY n DESC, id) FILTER (orphan) AS top_orphan
FROM checks LEFT JOIN counted USING (table_name, place)
GROUP BY table_name, place
