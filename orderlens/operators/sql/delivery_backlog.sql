WITH done AS (
    SELECT * FROM purchase_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
),
days AS (
    SELECT CAST(unnest(generate_series(
        (SELECT date_trunc('day', min(order_purchase_timestamp)) FROM done),
        (SELECT date_trunc('day', max(order_delivered_customer_date)) FROM done), INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT day, count(o.order_id) AS open_orders,
       count(CASE WHEN o.order_delivered_carrier_date < day + INTERVAL 1 DAY THEN 1 END) AS with_carrier,
       count(CASE WHEN o.order_estimated_delivery_date < day + INTERVAL 1 DAY THEN 1 END) AS overdue
FROM days LEFT JOIN done o
    ON o.order_purchase_timestamp < day + INTERVAL 1 DAY AND o.order_delivered_customer_date >= day + INTERVAL 1 DAY
GROUP BY day
