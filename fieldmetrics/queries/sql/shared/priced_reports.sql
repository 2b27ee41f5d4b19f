SELECT * FROM $monthly_reports
LEFT JOIN (SELECT crop_id, max(price_ngn_mt)::DECIMAL(24, 2) AS price FROM crop_prices GROUP BY ALL) USING (crop_id)
