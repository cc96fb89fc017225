SELECT customer_state, count(*) AS orders, count(*) / (SELECT count(*) FROM ref_window) AS share
FROM ref_window WHERE customer_state IS NOT NULL
GROUP BY customer_state ORDER BY orders DESC, customer_state ASC LIMIT 15
