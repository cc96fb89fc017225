WITH s AS (
    SELECT i.seller_id, sum(i.price) AS gmv, avg(o.review_score) AS avg_review
    FROM ref_items i LEFT JOIN ref_orders o ON i.order_id = o.order_id GROUP BY i.seller_id
)
SELECT coalesce(sum(gmv) FILTER (WHERE avg_review >= 4.0), 0.0) / nullif(sum(gmv), 0) AS gmv_share_high,
       count(*) FILTER (WHERE avg_review >= 4.0) / nullif(count(avg_review), 0) AS seller_share_high
FROM s
