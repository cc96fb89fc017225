SELECT *, n_failed = 0 AS passed FROM (
    SELECT * FROM (
        WITH t AS (SELECT * FROM ref_orders),
        r AS (
            SELECT 1 AS i, 'order_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS n_failed FROM t
            UNION ALL SELECT 2, 'order_id', 'unique',
                coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM t WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)), 0)
            UNION ALL SELECT 3, 'order_status', 'not_null', count(*) FILTER (WHERE order_status IS NULL) FROM t
            UNION ALL SELECT 4, 'order_status', 'in_set', count(*) FILTER (WHERE order_status IS NOT NULL AND order_status NOT IN
                ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')) FROM t
            UNION ALL SELECT 5, 'order_value', 'ge_0', count(*) FILTER (WHERE order_value < 0) FROM t
            UNION ALL SELECT 6, 'payment_value', 'ge_0', count(*) FILTER (WHERE payment_value < 0) FROM t
            UNION ALL SELECT 7, 'n_items', 'ge_1', count(*) FILTER (WHERE n_items < 1) FROM t
            UNION ALL SELECT 8, 'review_score', 'between_1_5', count(*) FILTER (WHERE review_score < 1 OR review_score > 5) FROM t
            UNION ALL SELECT 9, 'delivery_days', 'ge_0', count(*) FILTER (WHERE delivery_days < 0) FROM t
        )
        SELECT 'orders' AS table_name, column_name, check_name, CAST(n_failed AS BIGINT) AS n_failed FROM r ORDER BY i
    )
    UNION ALL
    SELECT * FROM (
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
    )
    UNION ALL
    SELECT * FROM (
        WITH t AS (SELECT * FROM ref_experiment),
        r AS (
            SELECT 1 AS i, 'userid' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE userid IS NULL) AS n_failed FROM t
            UNION ALL SELECT 2, 'userid', 'unique',
                coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM t WHERE userid IS NOT NULL GROUP BY userid HAVING count(*) > 1)), 0)
            UNION ALL SELECT 3, 'version', 'not_null', count(*) FILTER (WHERE version IS NULL) FROM t
            UNION ALL SELECT 4, 'version', 'in_set', count(*) FILTER (WHERE version NOT IN ('gate_30', 'gate_40')) FROM t
            UNION ALL SELECT 5, 'sum_gamerounds', 'not_null', count(*) FILTER (WHERE sum_gamerounds IS NULL) FROM t
            UNION ALL SELECT 6, 'sum_gamerounds', 'between_0_10000', count(*) FILTER (WHERE sum_gamerounds < 0 OR sum_gamerounds > 10000) FROM t
            UNION ALL SELECT 7, 'retention_1', 'not_null', count(*) FILTER (WHERE retention_1 IS NULL) FROM t
            UNION ALL SELECT 8, 'retention_1', 'in_set', count(*) FILTER (WHERE retention_1 NOT IN (0, 1)) FROM t
            UNION ALL SELECT 9, 'retention_7', 'not_null', count(*) FILTER (WHERE retention_7 IS NULL) FROM t
            UNION ALL SELECT 10, 'retention_7', 'in_set', count(*) FILTER (WHERE retention_7 NOT IN (0, 1)) FROM t
        )
        SELECT 'experiment' AS table_name, column_name, check_name, CAST(n_failed AS BIGINT) AS n_failed FROM r ORDER BY i
    )
)
