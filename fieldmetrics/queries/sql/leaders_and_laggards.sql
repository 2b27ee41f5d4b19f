WITH rated AS (SELECT * FROM $farm_quarters WHERE pct IS NOT NULL),
placed AS (
    SELECT *, 'leader' AS side,
           row_number() OVER (PARTITION BY quarter_no, crop_name ORDER BY pct DESC, farm_name) AS place
    FROM rated
    UNION ALL
    SELECT *, 'laggard', row_number() OVER (PARTITION BY quarter_no, crop_name ORDER BY pct, farm_name) FROM rated
)
SELECT p.quarter_str, p.crop_name, side, place::INT AS place, p.farm_name, p.pct::DOUBLE AS attainment_pct,
       e.pct::DOUBLE AS prev_attainment_pct
FROM placed p
LEFT JOIN rated e ON e.farm_name = p.farm_name AND e.crop_name = p.crop_name AND e.quarter_no = p.quarter_no - 1
WHERE place <= 5
