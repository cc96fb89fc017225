WITH r AS (
    SELECT order_month,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS rn
    FROM ref_window WHERE customer_unique_id IS NOT NULL
)
SELECT order_month, count(*) FILTER (WHERE rn = 1) AS new_orders, count(*) FILTER (WHERE rn > 1) AS returning_orders,
       (SELECT count(*) FILTER (WHERE rn > 1) / count(*) FROM r) AS returning_share
FROM r GROUP BY order_month
