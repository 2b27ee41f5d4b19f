SELECT year, CASE grouping(region, state) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'total' END AS scope,
       region, state, count(DISTINCT farm_id) AS n_farms, sum(yield_mt)::DOUBLE AS total_yield_mt,
       sum(target_yield_mt)::DOUBLE AS total_target_mt,
       round((10000 * sum(yield_c) // nullif(sum(target_c), 0))::BIGINT * 0.01, 1)::DOUBLE AS attainment_pct
FROM $monthly_reports
GROUP BY year, ROLLUP (region, state)
