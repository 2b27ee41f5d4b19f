WITH totals AS (
    SELECT quarter_str, quarter_no, sum(yield_mt * price) AS revenue, sum(yield_mt) FILTER (price IS NULL) AS unpriced
    FROM $priced_reports
    GROUP BY ALL
)
SELECT q.quarter_str, q.revenue / 1000000 AS revenue_m_ngn, coalesce(q.unpriced, 0)::DOUBLE AS unpriced_yield_mt,
       100 * (q.revenue - p.revenue) / nullif(p.revenue, 0) AS change_pct,
       (SELECT count(*) FROM dim_farm WHERE is_active) AS active_farms
FROM totals q LEFT JOIN totals p ON p.quarter_no = q.quarter_no - 1
