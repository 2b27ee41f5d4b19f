-- The input bookings that a build stores.
SELECT * FROM $known_bookings
WHERE abs(round(coalesce(actual_cost, 0), 2)) < 1000000000000
  AND NOT coalesce(planned_c > 0 AND 100000 * abs(actual_c) >= 9999995 * planned_c::HUGEINT, false)
