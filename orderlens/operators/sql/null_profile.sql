WITH p AS (
    SELECT 'order_id' AS column_name, round_even(100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'customer_unique_id' AS column_name, round_even(100.0 * count(*) FILTER (WHERE customer_unique_id IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'customer_state' AS column_name, round_even(100.0 * count(*) FILTER (WHERE customer_state IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'customer_city' AS column_name, round_even(100.0 * count(*) FILTER (WHERE customer_city IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'order_status' AS column_name, round_even(100.0 * count(*) FILTER (WHERE order_status IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'is_delivered' AS column_name, round_even(100.0 * count(*) FILTER (WHERE is_delivered IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'order_purchase_timestamp' AS column_name, round_even(100.0 * count(*) FILTER (WHERE order_purchase_timestamp IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'order_delivered_customer_date' AS column_name, round_even(100.0 * count(*) FILTER (WHERE order_delivered_customer_date IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'order_estimated_delivery_date' AS column_name, round_even(100.0 * count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'order_month' AS column_name, round_even(100.0 * count(*) FILTER (WHERE order_month IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'order_value' AS column_name, round_even(100.0 * count(*) FILTER (WHERE order_value IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'freight_value' AS column_name, round_even(100.0 * count(*) FILTER (WHERE freight_value IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'payment_value' AS column_name, round_even(100.0 * count(*) FILTER (WHERE payment_value IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'payment_type' AS column_name, round_even(100.0 * count(*) FILTER (WHERE payment_type IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'payment_installments' AS column_name, round_even(100.0 * count(*) FILTER (WHERE payment_installments IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'n_items' AS column_name, round_even(100.0 * count(*) FILTER (WHERE n_items IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'category' AS column_name, round_even(100.0 * count(*) FILTER (WHERE category IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'review_score' AS column_name, round_even(100.0 * count(*) FILTER (WHERE review_score IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'delivery_days' AS column_name, round_even(100.0 * count(*) FILTER (WHERE delivery_days IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'estimated_days' AS column_name, round_even(100.0 * count(*) FILTER (WHERE estimated_days IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'delay_days' AS column_name, round_even(100.0 * count(*) FILTER (WHERE delay_days IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
    UNION ALL
    SELECT 'is_late' AS column_name, round_even(100.0 * count(*) FILTER (WHERE is_late IS NULL) / count(*) * 10, 0) / 10 AS null_pct FROM ref_orders
)
SELECT column_name, null_pct FROM p WHERE null_pct > 0 ORDER BY null_pct DESC, column_name
