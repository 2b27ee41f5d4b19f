-- What each of four refreshes finds; the fourth repeats the third's clock.
SELECT run_no, run_at, week_start_date, farm_name, crop_name, sum(yield_c) AS y, sum(target_c) AS t
FROM $refresh_schedule JOIN $known_reports
  ON day >= run_at - INTERVAL 14 DAY AND (created_at IS NULL OR epoch_us(created_at) <= epoch_us(run_at))
WHERE period_type = 'WEEKLY'
GROUP BY ALL
