SELECT data_source, period_type, count(*) AS n_reports, 100 * count(*) FILTER (is_verified) / count(*) AS verified_pct,
       avg(days) AS avg_lag_days, max(days)::INT AS max_lag_days, count(*) FILTER (days > 14) AS n_late,
       count(*) FILTER (days < 0) AS n_early
FROM (
    SELECT *, make_timestamp(epoch_us(created_at))::DATE - if(period_type = 'MONTHLY', last_day(day), day) AS days
    FROM fact_yield LEFT JOIN $calendar_days USING (date_id)
)
GROUP BY ALL
