WITH lines AS (
    SELECT l.order_id, l.order_item_id, l.seller_id, o.order_purchase_timestamp AS t
    FROM order_lines l JOIN purchase_orders o ON l.order_id = o.order_id
),
ratings AS (
    SELECT l.seller_id, r.review_answer_timestamp AS answered, r.review_score
    FROM lines l JOIN order_reviews r ON l.order_id = r.order_id
),
known AS (
    SELECT l.order_id, l.order_item_id, l.seller_id, count(r.review_score) AS n_ratings, avg(r.review_score) AS rating
    FROM lines l LEFT JOIN ratings r ON r.seller_id = l.seller_id AND r.answered < l.t
    GROUP BY ALL
)
SELECT *, coalesce(rating >= 4.0, false) AS high_rated FROM known
