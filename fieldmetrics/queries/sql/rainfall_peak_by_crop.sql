SELECT crop, (sum(size) OVER same_crop)::BIGINT AS n, sum(total) OVER same_crop / n AS crop_mean,
       rainfall_bin AS peak_bin, size AS peak_n, total / size AS peak_mean,
       peak_mean / nullif(crop_mean, 0) AS peak_ratio
FROM (
    SELECT crop, band_order, rainfall_bin, count(*) AS size, sum(yield_mt::VARCHAR::DECIMAL(38, 18)) AS total
    FROM $observations
    WHERE crop IS NOT NULL AND band_order IS NOT NULL AND yield_mt IS NOT NULL
    GROUP BY ALL
)
WINDOW same_crop AS (PARTITION BY crop)
QUALIFY row_number() OVER (same_crop ORDER BY round(total / size, 9) DESC, band_order) = 1
