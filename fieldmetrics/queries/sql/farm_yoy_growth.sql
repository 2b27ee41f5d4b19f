WITH farms AS (SELECT farm_name, crop_name, year, sum(yield_c) AS y FROM $monthly_reports GROUP BY ALL),
crops AS (SELECT crop_name, year, sum(y) AS y FROM farms GROUP BY ALL)
SELECT f.farm_name, f.crop_name, f.year, f.y / 100 AS total_yield_mt, coalesce(fp.y, 0) / 100 AS prior_yield_mt,
       round((100000 * f.y // nullif(fp.y, 0))::BIGINT * 0.00001, 4)::DOUBLE AS growth_factor,
       round((100000 * c.y // nullif(cp.y, 0))::BIGINT * 0.00001, 4)::DOUBLE AS crop_growth_factor
FROM farms f
JOIN crops c ON c.crop_name = f.crop_name AND c.year = f.year
LEFT JOIN farms fp ON fp.farm_name = f.farm_name AND fp.crop_name = f.crop_name AND fp.year = f.year - 1
LEFT JOIN crops cp ON cp.crop_name = f.crop_name AND cp.year = f.year - 1
