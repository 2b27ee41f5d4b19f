SELECT yield_id, farm_code, crop_name, calendar_month, per_ha::DOUBLE AS yield_per_ha,
       avg(per_ha) OVER peers AS peer_mean, stddev_samp(per_ha) OVER peers AS peer_std,
       (per_ha - peer_mean) / peer_std AS z_score
FROM $monthly_reports
WHERE area_harvested_ha > 0
WINDOW peers AS (PARTITION BY crop_name, calendar_month)
QUALIFY min(per_ha) OVER peers < max(per_ha) OVER peers AND abs(z_score) > 1.96
