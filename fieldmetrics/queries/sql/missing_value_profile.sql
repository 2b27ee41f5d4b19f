WITH cells AS (
    SELECT 'fact_yield' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_yield) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_inputs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_inputs) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'farm_panel', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM farm_panel) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *, regexp_full_match(column_name, '.*_(ha|mt|mm|c|qty|ngn)') AS is_measure,
           CASE WHEN is_measure THEN cell::DOUBLE END AS amount
    FROM cells
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (cell IS NULL OR isnan(amount)) AS n_missing,
       100 * n_missing / n_rows AS missing_pct,
       CASE WHEN is_measure THEN count(*) FILTER (amount = 0) END AS n_zero,
       CASE WHEN is_measure THEN count(*) FILTER (amount < 0) END AS n_negative,
       min(amount) FILTER (isfinite(amount)) AS min_value, max(amount) FILTER (isfinite(amount)) AS max_value
FROM typed
GROUP BY table_name, column_name, is_measure
