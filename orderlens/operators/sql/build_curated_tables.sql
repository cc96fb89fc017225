WITH k AS (
    SELECT count(*) AS orders, count(DISTINCT customer_unique_id) AS customers,
           round_even(coalesce(sum(payment_value), 0.0) * 100, 0) / 100 AS gmv,
           round_even(avg(payment_value) * 100, 0) / 100 AS aov,
           round_even(avg(review_score) * 1000, 0) / 1000 AS avg_review,
           round_even((1.0 - avg(CASE WHEN is_delivered AND is_late IS NOT NULL THEN CAST(is_late AS INTEGER) END)) * 10000, 0) / 10000 AS on_time_rate,
           round_even(avg(delivery_days) * 10, 0) / 10 AS avg_delivery_days
    FROM ref_window
),
r AS (SELECT round_even(avg(CAST(is_repeat AS INTEGER)) * 10000, 0) / 10000 AS repeat_rate FROM ref_customers)
SELECT orders, customers, gmv, aov, repeat_rate, avg_review, on_time_rate, avg_delivery_days FROM k, r
