WITH dim_farm AS (SELECT * FROM main.dim_farm ORDER BY area_ha DESC NULLS LAST, farm_code LIMIT 5)
SELECT * FROM $cost_per_tonne
