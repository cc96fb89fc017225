SELECT order_month, orders, 100.0 * on_time_rate AS on_time_pct
FROM ref_monthly WHERE orders >= 100 ORDER BY on_time_rate ASC NULLS LAST, order_month ASC LIMIT 4
