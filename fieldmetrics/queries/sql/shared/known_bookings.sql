-- Input bookings with a known day, farm, crop and input. The _c columns are whole hundredths.
SELECT b.*, d.* EXCLUDE (date_id), farm_code, farm_name, state, crop_name, input_code, input_name,
       category AS input_category, unit,
       (planned_qty * 100)::BIGINT AS planned_c, (actual_qty * 100)::BIGINT AS actual_c,
       planned_qty::DECIMAL(24, 2) * unit_cost_ngn AS planned_cost,
       actual_qty::DECIMAL(24, 2) * unit_cost_ngn AS actual_cost
FROM fact_inputs b JOIN $calendar_days d USING (date_id) JOIN dim_farm USING (farm_id) JOIN dim_crop USING (crop_id)
JOIN dim_input_type USING (input_id)
