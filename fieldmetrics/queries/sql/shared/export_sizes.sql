SELECT 'monthly_kpi_export' AS export_name, count(*) AS row_count, count(DISTINCT (farm, crop)) AS n_series,
       coalesce(sum(yield_mt), 0) AS total_mt
FROM $monthly_kpi_export
UNION ALL
SELECT 'trend_forecast_export', count(*), count(DISTINCT (farm, crop)), coalesce(sum(forecast_mt), 0)
FROM $trend_forecast_export
