SELECT DISTINCT customer_state FROM ref_window WHERE customer_state IS NOT NULL ORDER BY customer_state
