SELECT farm, crop, split_part(farm, ' — ', 1) AS short_label, month_start,
       (row_number() OVER (PARTITION BY farm, crop ORDER BY month_start))::INT AS point_no,
       kind, yield_mt, ci_lower, ci_upper
FROM (
    SELECT farm, crop, month_start, 'history' AS kind, y AS yield_mt, NULL AS ci_lower, NULL AS ci_upper
    FROM $series_points
    UNION ALL
    SELECT farm, crop, strptime(month_label, '%b %Y')::DATE, 'forecast', forecast_mt, ci_lower, ci_upper
    FROM $trend_forecast_export
)
