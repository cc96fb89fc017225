WITH routed AS (
    SELECT r.seller_state, w.customer_state, w.delivery_days, w.estimated_days, w.is_late
    FROM ref_window w JOIN (SELECT DISTINCT l.order_id, s.seller_state FROM order_lines l JOIN sellers s ON s.seller_id = l.seller_id) r
    ON r.order_id = w.order_id
    WHERE w.is_delivered AND w.delivery_days IS NOT NULL AND w.estimated_days IS NOT NULL AND w.customer_state IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY seller_state, customer_state ORDER BY delivery_days) AS place,
           count(*) OVER (PARTITION BY seller_state, customer_state) AS n FROM routed
)
SELECT seller_state, customer_state, count(*) AS orders, avg(estimated_days) AS promised_days,
       avg(CASE WHEN is_late THEN 0.0 ELSE 1.0 END) AS on_time_rate,
       CAST(ceil(min(delivery_days) FILTER (WHERE 100 * place >= 95 * n)) AS BIGINT) AS target_days
FROM ranked GROUP BY seller_state, customer_state
