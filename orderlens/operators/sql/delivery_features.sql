SELECT order_id, order_month, is_delivered, delivery_days, estimated_days, delay_days, is_late FROM ref_orders
