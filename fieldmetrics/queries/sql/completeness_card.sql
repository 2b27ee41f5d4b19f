SELECT *, completeness_pct - max(completeness_pct) FILTER (quarter_str = 'Q1 2023') OVER () AS vs_baseline
FROM (
    SELECT quarter_str, count(*) AS expected_records, count(yield_id) AS records_submitted,
           count(*) - count(yield_id) AS missing_records, 100 * count(yield_id) / count(*) AS completeness_pct
    FROM $audit_slots
    GROUP BY ALL
)
