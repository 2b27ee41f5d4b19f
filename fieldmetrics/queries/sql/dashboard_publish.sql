SELECT card, headline, delta
FROM unnest(['yield', 'revenue', 'utilisation', 'completeness']) cards(card)
LEFT JOIN (
    SELECT 'yield' AS name, quarter_str, total_yield_mt AS headline, change_pct AS delta
    FROM $yield_card
    WHERE scope = 'all'
    UNION ALL SELECT 'revenue', quarter_str, revenue_m_ngn, change_pct FROM $revenue_card
    UNION ALL SELECT 'utilisation', quarter_str, utilisation_pct, gap_pct FROM $utilisation_card
    UNION ALL SELECT 'completeness', quarter_str, completeness_pct, vs_baseline FROM $completeness_card
) ON name = card AND quarter_str = 'Q1 2025'
