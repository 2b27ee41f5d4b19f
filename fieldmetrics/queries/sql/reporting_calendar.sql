SELECT date_id, day AS full_date, year::SMALLINT AS year, quarter(day)::SMALLINT AS quarter, quarter_str,
       calendar_month::SMALLINT AS month_num, rpad(monthname(day), 9, ' ') AS month_name,
       week(day)::SMALLINT AS week_num, dayofweek(day)::SMALLINT AS day_of_week, isodow(day) > 5 AS is_weekend,
       count(*) FILTER (period_type = 'DAILY') AS n_daily, count(*) FILTER (period_type = 'WEEKLY') AS n_weekly,
       count(*) FILTER (period_type = 'MONTHLY') AS n_monthly
FROM $calendar_days LEFT JOIN (SELECT date_id, period_type FROM $known_reports) USING (date_id)
GROUP BY ALL
