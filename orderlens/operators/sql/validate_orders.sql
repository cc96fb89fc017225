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
