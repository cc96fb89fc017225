SELECT min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
       count(*) AS n_rows, count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_unique_id) AS n_people
FROM ref_orders
