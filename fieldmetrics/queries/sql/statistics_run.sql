WITH model AS (SELECT count(DISTINCT obs_id) AS n, count(DISTINCT feature) AS features FROM $model_features)
SELECT 'panel_prepare' AS output_name, count(*) AS row_count FROM farm_panel
UNION ALL
VALUES ('dataset_profile', 1), ('correlation_matrix', 25), ('rainfall_response', 6), ('yield_model_metrics', 1)
UNION ALL SELECT 'quarterly_kpis', count(*) FROM $quarterly_kpis
UNION ALL SELECT 'annual_crop_summary', count(*) FROM $annual_crop_summary
UNION ALL SELECT 'fertilizer_yield_test', count(*) FROM $fertilizer_yield_test
UNION ALL SELECT 'fertilizer_trend_line', count(*) FROM $fertilizer_trend_line
UNION ALL SELECT 'yield_model_predictions', n FROM model
UNION ALL SELECT 'yield_model_top_features', if(n > 1, least(features, 6), 0) FROM model
UNION ALL SELECT 'series_summary', count(*) FROM $series_summary
UNION ALL SELECT 'difference_normality_test', count(*) FROM $difference_normality_test
UNION ALL SELECT 'forecast_chart_series', count(*) FROM $forecast_chart_series
UNION ALL SELECT 'monthly_kpi_export', count(*) FROM $monthly_kpi_export
UNION ALL SELECT 'trend_forecast_export', count(*) FROM $trend_forecast_export
