SELECT widget, farm_name, crop_name, month_start, input_name, input_category, unit, value_1, value_2, value_3, status
FROM (
    SELECT 'actual_forecast_target' AS widget, month_start,
           actual_mt AS value_1, forecast_mt AS value_2, target_mt AS value_3
    FROM $actual_forecast_target
    UNION ALL BY NAME
    SELECT 'crop_mix' AS widget, crop_name, total_yield_mt AS value_1, share_pct AS value_2
    FROM $crop_mix WHERE quarter_str = 'Q1 2025'
    UNION ALL BY NAME
    SELECT 'farm_scorecard' AS widget, farm_name, crop_name,
           total_yield_mt AS value_1, attainment_pct AS value_2, variance_pct AS value_3, status
    FROM $farm_scorecard
    UNION ALL BY NAME
    SELECT 'input_plan_status' AS widget, input_category, unit,
           total_planned AS value_1, total_actual AS value_2, utilisation_pct AS value_3, band AS status
    FROM $input_plan_status WHERE quarter_str = 'Q1 2025'
    UNION ALL BY NAME
    SELECT 'input_shortfalls' AS widget, farm_name, crop_name, input_name, input_category, unit,
           shortfall_qty AS value_1, utilisation_pct AS value_2, attainment_pct AS value_3
    FROM $input_shortfalls WHERE quarter_str = 'Q1 2025'
    UNION ALL BY NAME
    SELECT 'crop_forecast' AS widget, crop_name, month_start,
           forecast_mt AS value_1, ci_lower AS value_2, ci_upper AS value_3
    FROM $crop_forecast
)
