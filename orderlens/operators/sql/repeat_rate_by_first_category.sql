WITH f AS (
    SELECT customer_unique_id, arg_min(category, (order_purchase_timestamp, order_id)) AS first_category
    FROM ref_orders WHERE customer_unique_id IS NOT NULL GROUP BY 1
)
SELECT f.first_category, count(*) AS people, avg(CAST(c.is_repeat AS INTEGER)) AS repeat_rate
FROM ref_customers c JOIN f ON c.customer_unique_id = f.customer_unique_id
GROUP BY f.first_category HAVING count(*) >= 500
ORDER BY repeat_rate DESC, first_category ASC LIMIT 10
