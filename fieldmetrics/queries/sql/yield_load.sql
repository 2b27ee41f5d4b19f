SELECT submission_id,
       (SELECT coalesce(max(yield_id), 0) FROM fact_yield)
       + row_number() OVER (ORDER BY received_at, submission_id) AS yield_id,
       date_id, farm_id, crop_id, period_type, harvested::DOUBLE AS area_harvested_ha, tonnes::DOUBLE AS yield_mt,
       target::DOUBLE AS target_yield_mt, per_ha::DOUBLE AS yield_per_ha, attainment::DOUBLE AS attainment_pct,
       coalesce(is_verified, false) AS is_verified
FROM $yield_submissions ANTI JOIN $yield_quarantine USING (submission_id)
