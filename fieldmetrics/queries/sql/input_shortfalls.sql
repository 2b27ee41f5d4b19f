SELECT quarter_str, farm_name, crop_name, input_name, input_category, unit, utilisation_pct,
       round(total_planned - total_actual, 2) AS shortfall_qty, attainment_pct
FROM $input_utilisation_view JOIN $farm_ranking USING (quarter_str, farm_name, crop_name)
WHERE utilisation_pct < 90 AND (attainment_pct < 95 OR attainment_pct IS NULL)
