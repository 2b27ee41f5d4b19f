SELECT run_no, make_timestamp(2025, 3, day_no, 6, 0, 0) AS run_at
FROM (VALUES (1, 13), (2, 20), (3, 27), (4, 27)) runs(run_no, day_no)
