WITH t AS (SELECT * FROM ref_customers),
r AS (
    SELECT 1 AS i, 'customer_unique_id' AS column_name, 'not_null' AS check_name,
           count(*) FILTER (WHERE customer_unique_id IS NULL) AS n_failed FROM t
    UNION ALL SELECT 2, 'customer_unique_id', 'unique',
        coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM t WHERE customer_unique_id IS NOT NULL
                                     GROUP BY customer_unique_id HAVING count(*) > 1)), 0)
    UNION ALL SELECT 3, 'n_orders', 'not_null', count(*) FILTER (WHERE n_orders IS NULL) FROM t
    UNION ALL SELECT 4, 'n_orders', 'ge_1', count(*) FILTER (WHERE n_orders < 1) FROM t
    UNION ALL SELECT 5, 'is_repeat', 'not_null', count(*) FILTER (WHERE is_repeat IS NULL) FROM t
    UNION ALL SELECT 6, 'total_spend', 'ge_0', count(*) FILTER (WHERE total_spend < 0) FROM t
)
SELECT 'customers' AS table_name, column_name, check_name, CAST(n_failed AS BIGINT) AS n_failed FROM r ORDER BY i
