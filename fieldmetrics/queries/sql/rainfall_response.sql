WITH bands AS (
    SELECT band_order, count(*) AS n, (sum(yield_mt::VARCHAR::DECIMAL(36, 18)) * 10)::VARCHAR::DOUBLE / n AS tenths,
           stddev_samp(yield_mt) AS std
    FROM $observations
    WHERE band_order IS NOT NULL AND yield_mt IS NOT NULL
    GROUP BY band_order
)
SELECT band_order, rainfall_bin, coalesce(n, 0) AS n, round_even(tenths, 0) / 10 AS mean_yield,
       round_even(round(std * 10, 9), 0) / 10 AS std_yield,
       band_order IS NOT DISTINCT FROM (SELECT first(band_order ORDER BY tenths DESC, band_order) FROM bands) AS is_peak
FROM (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS band_order,
           unnest(['<60mm', '60-90', '90-120', '120-160', '160-200', '200+']) AS rainfall_bin
)
LEFT JOIN bands USING (band_order)
