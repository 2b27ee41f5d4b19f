SELECT crop_name, calendar_month, rpad(monthname(min(day)), 9, ' ') AS month_name,
       round((sum(yield_c) // count(*))::BIGINT * 0.01, 1)::DOUBLE AS historical_avg_yield,
       round(floor(sqrt((count(*) * sum(yield_c::HUGEINT * yield_c) - sum(yield_c) * sum(yield_c))
                        // nullif(count(*) * (count(*) - 1), 0)))::BIGINT * 0.01, 1)::DOUBLE AS yield_std_dev
FROM $monthly_reports
GROUP BY crop_name, calendar_month
