-- Each owed month of each active farm and main crop: once per report that fills it, or once without any.
SELECT farm_id, crop_id, farm_code, farm_name, crop_code, crop_name, day, quarter_str, yield_id, yield_mt, is_verified
FROM (
    SELECT farm_id, farm_code, farm_name, crop_id, crop_code, crop_name, date_id, day, quarter_str
    FROM dim_farm, dim_crop, $calendar_days
    WHERE is_active AND crop_name IN ('Oil Palm', 'Maize', 'Cassava')
      AND day = month_start AND year IN (2023, 2024, 2025)
)
LEFT JOIN (SELECT * FROM fact_yield WHERE period_type = 'MONTHLY') USING (farm_id, crop_id, date_id)
