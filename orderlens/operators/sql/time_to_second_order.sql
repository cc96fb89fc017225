WITH f AS (SELECT customer_unique_id, min(order_purchase_timestamp) AS first_ts FROM ref_orders
           WHERE customer_unique_id IS NOT NULL GROUP BY 1),
g AS (
    SELECT f.customer_unique_id,
           (epoch_us(min(o.order_purchase_timestamp)) - epoch_us(any_value(f.first_ts))) / 86400000000.0 AS gap
    FROM f JOIN ref_orders o ON o.customer_unique_id = f.customer_unique_id AND o.order_purchase_timestamp > f.first_ts
    GROUP BY f.customer_unique_id
)
SELECT count(*) AS people, quantile_cont(gap, 0.5) AS median_days, avg(gap) AS mean_days,
       avg(CAST(gap <= 30 AS INTEGER)) AS share_30, avg(CAST(gap <= 90 AS INTEGER)) AS share_90
FROM g
