WITH gaps AS (
    SELECT customer_unique_id, order_purchase_timestamp AS t, payment_value,
           t - lag(t) OVER (PARTITION BY customer_unique_id ORDER BY t) AS gap
    FROM ref_orders WHERE customer_unique_id IS NOT NULL
),
numbered AS (
    SELECT *, 1 + count(CASE WHEN gap > INTERVAL 24 HOUR THEN 1 END)
        OVER (PARTITION BY customer_unique_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS trip_no
    FROM gaps
)
SELECT customer_unique_id, trip_no, min(t) AS trip_start, max(t) AS trip_end, count(*) AS n_orders, coalesce(sum(payment_value), 0.0) AS gmv
FROM numbered GROUP BY customer_unique_id, trip_no
