WITH cells AS (
    SELECT obs_id, measure, amount
    FROM (SELECT * REPLACE (area_planted_ha::DOUBLE AS area_planted_ha) FROM $observations)
    UNPIVOT INCLUDE NULLS (
        amount FOR measure IN (yield_mt, fertilizer_kg_ha, labour_mandays_ha, rainfall_mm, area_planted_ha))
), pairs AS (
    SELECT a.measure AS col_a, b.measure AS col_b, if(b.amount IS NULL, NULL, a.amount) AS x,
           if(a.amount IS NULL, NULL, b.amount) AS y
    FROM cells a JOIN cells b USING (obs_id)
)
SELECT col_a, col_b, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 3) + 0 END AS r
FROM pairs
GROUP BY ALL
