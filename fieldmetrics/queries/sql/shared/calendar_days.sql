-- Every day of 2022 to 2026 and the periods that it belongs to.
SELECT strftime(day, '%Y%m%d')::INT AS date_id, day, year(day)::INT AS year, month(day)::INT AS calendar_month,
       'Q' || quarter(day) || ' ' || year(day) AS quarter_str, year(day) * 4 + quarter(day) AS quarter_no,
       date_trunc('month', day)::DATE AS month_start, date_trunc('week', day)::DATE AS week_start_date
FROM (SELECT DATE '2022-01-01' + range::INT AS day FROM range(1826))
