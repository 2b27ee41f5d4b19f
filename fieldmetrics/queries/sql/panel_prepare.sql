SELECT obs_id, obs_date, year, month, quarter, farm, crop, yield_mt, attainment_pct, yield_per_ha, rainfall_bin
FROM $observations
