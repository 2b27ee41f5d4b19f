-- Distinct harvest submissions, with each number text as a decimal where it is one that fits.
SELECT *,
       CASE WHEN harvested > 0
            THEN round((10000 * (tonnes * 100)::BIGINT // (harvested * 100)::BIGINT) * 0.0001, 3) END AS per_ha,
       CASE WHEN target > 0
            THEN round((100000 * (tonnes * 100)::BIGINT // (target * 100)::BIGINT) * 0.001, 2) END AS attainment
FROM (
    SELECT DISTINCT *,
           try_cast(regexp_extract(area_harvested_ha, '\A *([+-]?\d+(\.\d+)?) *\z', 1) AS DECIMAL(8, 2)) AS harvested,
           try_cast(regexp_extract(yield_mt, '\A *([+-]?\d+(\.\d+)?) *\z', 1) AS DECIMAL(10, 2)) AS tonnes,
           try_cast(regexp_extract(target_yield_mt, '\A *([+-]?\d+(\.\d+)?) *\z', 1) AS DECIMAL(10, 2)) AS target
    FROM yield_inbox
)
