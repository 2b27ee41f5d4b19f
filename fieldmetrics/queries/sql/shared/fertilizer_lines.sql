-- Yield on fertilizer overall (level 3), per crop (level 2) and per farm and crop (level 0). The p-value is the
-- series for Student's t with whole degrees of freedom: its tail where that converges fast, else one minus its head.
SELECT *, CASE
    WHEN n < 3 OR r IS NULL THEN NULL
    WHEN abs(r) > 1 - 2e-15 THEN 0
    WHEN r * r * n > 2 THEN abs(r) / sqrt(pi()) * list_sum([
        exp(lgamma(k / 2 + 0.5) - lgamma(k / 2 + 1) + k / 2 * ln(1 - r * r))
        FOR k IN range(n - 2, n + (80 / (r * r))::BIGINT, 2)])
    ELSE 1 - n % 2 * 2 * asin(abs(r)) / pi() - abs(r) / sqrt(pi()) * coalesce(list_sum([
        exp(lgamma(k / 2 + 0.5) - lgamma(k / 2 + 1) + k / 2 * ln(1 - r * r)) FOR k IN range(n % 2, n - 2, 2)]), 0)
    END AS p_value
FROM (
    SELECT grouping(farm, crop) AS level, farm, crop, count(*) AS n, min(x) AS min_x, max(x) AS max_x,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r,
           CASE WHEN min(x) < max(x) THEN var_pop(y) / var_pop(x) END AS variance_ratio
    FROM (SELECT farm, crop, fertilizer_kg_ha AS x, yield_mt AS y FROM $observations)
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY GROUPING SETS ((), (crop), (farm, crop))
)
