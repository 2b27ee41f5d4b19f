WITH reports AS $accepted_reports, bookings AS $accepted_bookings, monthly AS (
    SELECT * FROM reports WHERE period_type = 'MONTHLY'
)
SELECT object_name, kind, row_count, coalesce(offered - row_count, 0) AS rejected_count
FROM (
    SELECT 'dim_date' AS object_name, 'table' AS kind, count(*) AS row_count, NULL AS offered FROM $calendar_days
    UNION ALL SELECT 'dim_farm', 'table', count(*), NULL FROM dim_farm
    UNION ALL SELECT 'dim_crop', 'table', count(*), NULL FROM dim_crop
    UNION ALL SELECT 'dim_input_type', 'table', count(*), NULL FROM dim_input_type
    UNION ALL SELECT 'fact_yield', 'table', count(*), (SELECT count(*) FROM fact_yield) FROM reports
    UNION ALL SELECT 'fact_inputs', 'table', count(*), (SELECT count(*) FROM fact_inputs) FROM bookings
    UNION ALL SELECT 'monthly_yield_view', 'view', count(*), NULL FROM monthly
    UNION ALL SELECT 'input_utilisation_view', 'view',
                     count(DISTINCT (quarter_str, farm_name, crop_name, input_name, input_category, unit)), NULL
              FROM bookings
    UNION ALL SELECT 'quarterly_scorecard', 'report', count(DISTINCT (quarter_str, farm_name, state, crop_name)), NULL
              FROM monthly
    UNION ALL SELECT 'yield_trend', 'report', count(*), NULL FROM monthly
    UNION ALL SELECT 'farm_ranking', 'report', count(DISTINCT (quarter_str, farm_name, crop_name)), NULL FROM monthly
    UNION ALL SELECT 'seasonal_forecast', 'report', count(DISTINCT (crop_name, calendar_month)), NULL FROM monthly
    UNION ALL SELECT 'completeness_audit', 'report', count(*), NULL FROM $completeness_audit
    UNION ALL SELECT 'input_yield_correlation', 'report', count(DISTINCT (crop_name, state, quarter_str)), NULL
              FROM monthly SEMI JOIN bookings USING (farm_id, crop_id, date_id)
)
