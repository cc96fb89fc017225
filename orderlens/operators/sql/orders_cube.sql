SELECT grouping(customer_state) = 0 AS by_state, grouping(category) = 0 AS by_category, grouping(order_month) = 0 AS by_month,
       customer_state, category, order_month, count(*) AS orders, count(DISTINCT customer_unique_id) AS customers,
       coalesce(sum(payment_value), 0.0) AS gmv, avg(review_score) AS avg_review, avg(CAST(is_late AS INTEGER)) AS late_rate
FROM ref_window GROUP BY CUBE (customer_state, category, order_month) HAVING count(*) > 0
