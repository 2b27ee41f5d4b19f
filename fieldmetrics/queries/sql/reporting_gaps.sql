SELECT farm_code, crop_code, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS n_months,
       max(day) = DATE '2025-12-01' AS is_open
FROM (SELECT *, count(yield_id) OVER (PARTITION BY farm_id, crop_id ORDER BY day) AS sent_before FROM $audit_slots)
WHERE yield_id IS NULL
GROUP BY farm_code, crop_code, sent_before
