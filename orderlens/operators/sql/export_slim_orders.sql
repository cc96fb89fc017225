SELECT order_id, order_month, customer_state, category, payment_value, review_score, delivery_days, is_late, order_status
FROM ref_window
