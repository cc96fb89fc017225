WITH o AS (SELECT CAST(count(*) AS DOUBLE) AS order_count,
                  CAST(count(*) FILTER (WHERE review_score < 1 OR review_score > 5) AS DOUBLE) AS bad_scores FROM ref_orders),
c AS (SELECT avg(CAST(is_repeat AS INTEGER)) AS repeat_rate FROM ref_customers)
SELECT 'order_count' AS check_name, order_count AS value, order_count > 95000 AND order_count < 105000 AS passed FROM o
UNION ALL SELECT 'repeat_rate', repeat_rate, coalesce(repeat_rate > 0.02 AND repeat_rate < 0.05, false) FROM c
UNION ALL SELECT 'review_score_range', bad_scores, bad_scores = 0 FROM o
