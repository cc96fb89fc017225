SELECT category, count(*) AS orders, coalesce(sum(payment_value), 0.0) AS gmv, avg(review_score) AS avg_review
FROM ref_window GROUP BY category ORDER BY gmv DESC, category ASC LIMIT 12
