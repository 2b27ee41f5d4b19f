WITH steps AS (
    SELECT farm, crop, y - lag(y) OVER (PARTITION BY farm, crop ORDER BY place) AS d FROM $series_points
), moments AS (
    SELECT farm, crop, count(e) AS n, avg(e ^ 2) AS m2, avg(e ^ 3) AS m3, avg(e ^ 4) AS m4
    FROM (SELECT *, d - avg(d) OVER (PARTITION BY farm, crop) AS e FROM steps)
    GROUP BY ALL
), tested AS (
    SELECT farm, crop, m3 / m2 ^ 1.5 * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS y,
           3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) AS beta,
           sqrt(2 * (beta - 1)) - 1 AS w2, asinh(y / sqrt(2 / (w2 - 1))) / sqrt(ln(sqrt(w2))) AS z1,
           (m4 / m2 ^ 2 - 3 * (n - 1) / (n + 1))
               / sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ^ 2 * (n + 3) * (n + 5))) AS x,
           6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS s,
           6 + 8 / s * (2 / s + sqrt(1 + 4 / s ^ 2)) AS a,
           (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)) AS z2
    FROM moments
    WHERE n >= 8 AND m2 >= 1e-12
)
SELECT farm, crop, n, z1 ^ 2 + z2 ^ 2 AS k2, exp(-k2 / 2) AS p_value
FROM moments LEFT JOIN tested USING (farm, crop)
