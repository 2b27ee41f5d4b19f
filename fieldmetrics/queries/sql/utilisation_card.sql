SELECT quarter_str, count(*) FILTER (costed) AS n_costed, count(*) FILTER (NOT costed) AS n_skipped,
       (sum(planned_cost) FILTER (costed))::DOUBLE AS planned_cost_ngn,
       (sum(actual_cost) FILTER (costed))::DOUBLE AS actual_cost_ngn,
       100 * actual_cost_ngn / nullif(planned_cost_ngn, 0) AS utilisation_pct, utilisation_pct - 100 AS gap_pct
FROM (SELECT *, planned_cost + actual_cost IS NOT NULL AS costed FROM $known_bookings)
GROUP BY quarter_str
