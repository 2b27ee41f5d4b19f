SELECT crop, horizon::INT AS horizon, count(*) AS n, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       100 * avg((abs(e) <= 1e-6 + 1.96 * spread)::INT) AS coverage_pct
FROM (
    SELECT crop, spread, place - last_place AS horizon, a + b * (5 + horizon) - y AS e
    FROM $trend_fits JOIN $series_points USING (farm, crop)
)
WHERE horizon BETWEEN 1 AND 6
GROUP BY ALL
