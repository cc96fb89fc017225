SELECT count(*) AS orders, coalesce(sum(payment_value), 0.0) AS gmv, coalesce(avg(review_score), 0.0) AS avg_review,
       coalesce(avg(CAST(is_late AS DOUBLE)), 0.0) AS late_rate
FROM ref_window
