SELECT farm, crop, step, strftime(last_month + INTERVAL (step) MONTH, '%b %Y') AS month_label,
       round_even(round((a + b * (5 + step)) * 10, 8), 0) / 10 + 0 AS forecast_mt,
       round_even(round((a + b * (5 + step) - 1.96 * spread) * 10, 8), 0) / 10 + 0 AS ci_lower,
       round_even(round((a + b * (5 + step) + 1.96 * spread) * 10, 8), 0) / 10 + 0 AS ci_upper
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step FROM $trend_fits WHERE is_latest)
