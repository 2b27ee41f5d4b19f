WITH maize AS (
    SELECT * FROM dim_crop WHERE crop_name = 'Maize'
), first_farm AS (
    SELECT * FROM dim_farm WHERE farm_name = (SELECT arg_min(farm_name, farm_code) FROM dim_farm)
)
SELECT 'crop' AS slice_name, * FROM (WITH dim_crop AS (FROM maize) FROM $widget_rows)
UNION ALL SELECT 'farm', * FROM (WITH dim_farm AS (FROM first_farm) FROM $widget_rows)
UNION ALL SELECT 'farm_crop', * FROM (WITH dim_crop AS (FROM maize), dim_farm AS (FROM first_farm) FROM $widget_rows)
