SELECT quarter_str, farm_name, crop_name, total::DOUBLE AS total_yield_mt, cost::DOUBLE AS total_cost_ngn,
       CASE WHEN total > 0 THEN cost / total END AS cost_per_mt
FROM $farm_quarters
FULL JOIN (
    SELECT quarter_str, farm_name, crop_name, sum(round(actual_cost, 2)) AS cost FROM $known_bookings GROUP BY ALL
) USING (quarter_str, farm_name, crop_name)
