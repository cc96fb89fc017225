WITH r AS (
    SELECT customer_unique_id, order_purchase_timestamp AS ts,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS rn
    FROM ref_orders WHERE customer_unique_id IS NOT NULL
),
g AS (
    SELECT customer_unique_id,
           floor((epoch_us(max(ts) FILTER (WHERE rn = 2)) - epoch_us(max(ts) FILTER (WHERE rn = 1))) / 86400000000.0) AS gap
    FROM r WHERE rn <= 2 GROUP BY customer_unique_id
)
SELECT count(*) AS people, count(*) FILTER (WHERE gap <= 90) / count(*) AS rate,
       quantile_cont(gap, 0.5) AS median_gap, (SELECT avg(n_orders) FROM ref_customers) AS avg_orders
FROM g
