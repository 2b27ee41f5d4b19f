WITH reports AS $accepted_reports, asked AS (
    SELECT 'month' AS question, farm_name, crop_name, yield_mt AS amount FROM reports
    WHERE period_type = 'MONTHLY' AND month_start = DATE '2025-03-01'
    UNION ALL
    SELECT 'crop', farm_name, crop_name, yield_mt FROM reports WHERE period_type = 'MONTHLY' AND crop_name = 'Maize'
    UNION ALL
    SELECT 'days', farm_name, crop_name, yield_mt FROM reports
    WHERE period_type = 'WEEKLY' AND day BETWEEN DATE '2025-03-14' AND DATE '2025-03-27'
    UNION ALL
    SELECT 'inputs', farm_name, crop_name, sum(round(actual_cost, 2)) FROM $accepted_bookings
    WHERE quarter_str = 'Q1 2025' GROUP BY farm_name, crop_name, input_name, input_category, unit
)
SELECT question, farm_name, crop_name, count(*) AS n_rows, sum(amount)::DOUBLE AS total FROM asked GROUP BY ALL
