SELECT 'kpis' AS artifact, CAST(1 AS BIGINT) AS n_records
UNION ALL SELECT 'outcomes', 1
UNION ALL SELECT 'monthly', (SELECT count(*) FROM ref_monthly)
UNION ALL SELECT 'funnel', 6
UNION ALL SELECT 'categories', (SELECT least(count(DISTINCT category), 12) FROM ref_window)
UNION ALL SELECT 'states', (SELECT least(count(DISTINCT customer_state), 15) FROM ref_window)
