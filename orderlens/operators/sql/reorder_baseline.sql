WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS place
    FROM ref_orders WHERE customer_unique_id IS NOT NULL
), bought AS (
    SELECT p.order_id, p.customer_unique_id, p.place, l.product_id FROM placed p JOIN order_lines l ON l.order_id = p.order_id
), kinds AS (
    SELECT *, CASE WHEN place = 1 THEN 'first'
                   WHEN order_id IN (SELECT b.order_id FROM bought b JOIN bought e ON e.customer_unique_id = b.customer_unique_id
                                     AND e.product_id = b.product_id AND e.place < b.place) THEN 'same_product'
                   ELSE 'other' END AS kind FROM placed
)
SELECT kind, count(*) AS orders, count(DISTINCT customer_unique_id) AS people, avg(payment_value) AS aov,
       avg(CASE WHEN order_status IN ('canceled', 'unavailable') THEN 1.0 ELSE 0.0 END) AS failed_rate
FROM kinds GROUP BY kind
