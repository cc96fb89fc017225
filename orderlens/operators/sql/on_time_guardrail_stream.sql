SELECT CAST(date_trunc('week', order_delivered_customer_date) AS DATE) AS week, count(*) AS deliveries,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late,
       1 - count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) / count(*) AS on_time_rate,
       avg((epoch_us(order_estimated_delivery_date) - epoch_us(order_delivered_customer_date)) / 86400000000.0) AS avg_buffer_days,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) * 10 > count(*) AS alert
FROM purchase_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
GROUP BY 1
