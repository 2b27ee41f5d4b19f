WITH tagged AS (
    SELECT yield_mt AS amount, unnest([
        'yield_all', if(date_id BETWEEN 20250101 AND 20250331, 'yield_date', NULL),
        if(date_id BETWEEN 20250101 AND 20250331 AND period_type = 'WEEKLY', 'yield_period', NULL),
        if(farm_id = (SELECT arg_max(farm_id, farm_code) FROM dim_farm), 'yield_farm', NULL),
        if(crop_id IN (SELECT crop_id FROM dim_crop WHERE crop_name = 'Maize'), 'yield_crop', NULL)]) AS lookup_name
    FROM fact_yield
    UNION ALL
    SELECT coalesce(actual_qty, 0), unnest([
        'inputs_all', if(date_id BETWEEN 20250101 AND 20250331, 'inputs_date', NULL),
        if(farm_id = (SELECT arg_max(farm_id, farm_code) FROM dim_farm), 'inputs_farm', NULL)])
    FROM fact_inputs
)
SELECT lookup_name, count(amount) AS n_rows, coalesce(sum(amount), 0)::DOUBLE AS total
FROM unnest(['yield_all', 'yield_date', 'yield_period', 'yield_farm', 'yield_crop',
             'inputs_all', 'inputs_date', 'inputs_farm']) lookups(lookup_name)
LEFT JOIN tagged USING (lookup_name)
GROUP BY ALL
