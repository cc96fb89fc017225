WITH late AS (
    SELECT w.order_month, w.delay_days, w.review_score,
           (epoch_us(o.order_delivered_carrier_date) - epoch_us(l.hand_over_limit)) / 86400000000.0 AS overrun
    FROM ref_window w JOIN purchase_orders o ON o.order_id = w.order_id
    LEFT JOIN (SELECT order_id, min(shipping_limit_date) AS hand_over_limit FROM order_lines GROUP BY order_id) l ON l.order_id = w.order_id
    WHERE w.is_delivered AND w.is_late
), caused AS (
    SELECT *, CASE WHEN overrun IS NULL THEN 'unknown' WHEN overrun <= 0 THEN 'carrier'
                   WHEN overrun >= delay_days THEN 'seller' ELSE 'both' END AS cause FROM late
)
SELECT order_month, cause, count(*) AS late_orders,
       count(*) / (SELECT count(*) FROM caused m WHERE m.order_month = c.order_month) AS share,
       avg(delay_days) AS avg_delay_days, avg(review_score) AS avg_review
FROM caused c GROUP BY order_month, cause
