SELECT order_id, order_purchase_timestamp, order_status, payment_value, customer_unique_id FROM ref_window
