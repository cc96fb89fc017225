WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS place
    FROM ref_orders WHERE customer_unique_id IS NOT NULL
),
person AS (
    SELECT f.is_late AS first_late, count(l.order_id) > 0 AS repeats, coalesce(sum(l.payment_value), 0) AS spend
    FROM (SELECT * FROM placed WHERE place = 1 AND is_delivered AND is_late IS NOT NULL) f
    LEFT JOIN (SELECT * FROM placed WHERE place > 1) l ON f.customer_unique_id = l.customer_unique_id
    GROUP BY f.customer_unique_id, f.is_late
),
grouped AS (
    SELECT first_late, count(*) AS people, avg(CAST(repeats AS INTEGER)) AS repeat_rate, avg(spend) AS later_spend
    FROM person GROUP BY first_late
)
SELECT *, people * ((SELECT later_spend FROM grouped WHERE NOT first_late) - later_spend) AS gmv_leak FROM grouped
