SELECT i.seller_id, sum(i.price) AS gmv, count(*) AS n_items, avg(o.review_score) AS avg_review
FROM ref_items i LEFT JOIN ref_orders o ON i.order_id = o.order_id GROUP BY i.seller_id
