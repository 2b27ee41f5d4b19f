SELECT quarter_str, input_category, unit, p / 100 AS total_planned, a / 100 AS total_actual,
       100 * a / nullif(p, 0) AS utilisation_pct, if(utilisation_pct > 100, 100, utilisation_pct) AS bar_pct,
       CASE WHEN utilisation_pct < 80 THEN 'short' WHEN utilisation_pct < 90 THEN 'low'
            WHEN utilisation_pct <= 100 THEN 'on_plan' WHEN utilisation_pct > 100 THEN 'over' END AS band
FROM (
    SELECT quarter_str, input_category, unit, sum(planned_c) AS p, sum(actual_c) AS a FROM $known_bookings GROUP BY ALL
)
