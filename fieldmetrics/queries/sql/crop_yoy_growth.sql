SELECT crop_name, now_c / 100 AS current_yield_mt, before_c / 100 AS prior_yield_mt,
       round((100000 * now_c // nullif(before_c, 0))::BIGINT * 0.00001, 4)::DOUBLE AS growth_factor
FROM (
    SELECT crop_name, sum(yield_c * (year = 2025)::INT) AS now_c, sum(yield_c * (year = 2024)::INT) AS before_c
    FROM $monthly_reports
    WHERE year IN (2024, 2025)
    GROUP BY ALL
)
