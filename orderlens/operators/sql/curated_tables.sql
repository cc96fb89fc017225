-- Curated tables written independently in DuckDB SQL, as common table
-- expressions that the per-query reference SQL builds on. Window: purchases
-- from 2016-09-01 00:00 up to, not including, 2018-09-01 00:00.
WITH
ref_category_names AS (
    SELECT product_category_name, min(product_category_name_english) AS english
    FROM category_names GROUP BY product_category_name
),
ref_product_category AS (
    SELECT p.product_id, coalesce(c.english, p.product_category_name, 'unknown') AS category
    FROM products p LEFT JOIN ref_category_names c ON p.product_category_name = c.product_category_name
),
ref_items AS (
    SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id,
           coalesce(pc.category, 'unknown') AS category, l.price, l.freight_value, l.shipping_limit_date
    FROM order_lines l LEFT JOIN ref_product_category pc ON l.product_id = pc.product_id
),
ref_item_totals AS (
    SELECT order_id, sum(price) AS order_value, sum(freight_value) AS freight_value, count(*) AS n_items
    FROM order_lines GROUP BY order_id
),
ref_dominant AS (
    SELECT order_id, category FROM (
        SELECT order_id, category,
               row_number() OVER (PARTITION BY order_id ORDER BY n DESC, category ASC) AS rn
        FROM (SELECT order_id, category, count(*) AS n FROM ref_items GROUP BY order_id, category)
    ) WHERE rn = 1
),
ref_payments AS (
    SELECT s.order_id, s.payment_value, s.payment_installments, t.payment_type FROM
        (SELECT order_id, sum(payment_value) AS payment_value, max(payment_installments) AS payment_installments
         FROM order_payments GROUP BY order_id) s
    JOIN (SELECT order_id, payment_type FROM (
            SELECT order_id, payment_type,
                   row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC, payment_sequential ASC) AS rn
            FROM order_payments) WHERE rn = 1) t
    ON s.order_id = t.order_id
),
ref_reviews AS (
    SELECT order_id, avg(review_score) AS review_score, count(*) AS n_reviews FROM order_reviews GROUP BY order_id
),
ref_orders AS (
    SELECT o.order_id, b.customer_unique_id, b.customer_state, b.customer_city, o.order_status,
           coalesce(o.order_status = 'delivered', false) AS is_delivered,
           o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
           CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month,
           it.order_value, it.freight_value, p.payment_value, p.payment_type, p.payment_installments,
           it.n_items, coalesce(d.category, 'unknown') AS category, r.review_score,
           (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS delivery_days,
           (epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS estimated_days,
           (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) / 86400000000.0 AS delay_days,
           CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
                ELSE coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) END AS is_late
    FROM purchase_orders o
    LEFT JOIN buyers b ON o.customer_id = b.customer_id
    LEFT JOIN ref_item_totals it ON o.order_id = it.order_id
    LEFT JOIN ref_dominant d ON o.order_id = d.order_id
    LEFT JOIN ref_payments p ON o.order_id = p.order_id
    LEFT JOIN ref_reviews r ON o.order_id = r.order_id
),
ref_customers AS (
    SELECT customer_unique_id,
           min(order_purchase_timestamp) AS first_order, max(order_purchase_timestamp) AS last_order,
           count(*) AS n_orders, coalesce(sum(payment_value), 0.0) AS total_spend, avg(review_score) AS avg_review,
           arg_min(customer_state, (order_purchase_timestamp, order_id)) FILTER (WHERE customer_state IS NOT NULL) AS state,
           CAST(date_trunc('month', min(order_purchase_timestamp)) AS DATE) AS cohort_month,
           count(*) > 1 AS is_repeat
    FROM ref_orders WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
),
ref_window AS (
    SELECT * FROM ref_orders
    WHERE order_purchase_timestamp >= TIMESTAMP '2016-09-01 00:00:00'
      AND order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
),
ref_known AS (
    SELECT * FROM ref_window WHERE is_delivered AND is_late IS NOT NULL
),
ref_rated AS (
    SELECT * FROM ref_known WHERE review_score IS NOT NULL AND delivery_days IS NOT NULL
),
ref_monthly AS (
    SELECT order_month, count(*) AS orders, coalesce(sum(payment_value), 0.0) AS gmv,
           count(DISTINCT customer_unique_id) AS unique_customers,
           avg(review_score) AS avg_review, avg(delivery_days) AS avg_delivery_days,
           coalesce(sum(payment_value), 0.0) / count(*) AS aov,
           1.0 - avg(CASE WHEN is_delivered AND is_late IS NOT NULL THEN CAST(is_late AS INTEGER) END) AS on_time_rate
    FROM ref_window GROUP BY order_month
),
ref_experiment AS (
    SELECT userid, version, sum_gamerounds, CAST(retention_1 AS INTEGER) AS retention_1,
           CAST(retention_7 AS INTEGER) AS retention_7
    FROM game_units WHERE sum_gamerounds < 10000
)
