SELECT order_id, payment_value, payment_installments, payment_type FROM ref_payments
