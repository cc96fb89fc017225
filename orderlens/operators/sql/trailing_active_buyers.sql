WITH o AS (SELECT customer_unique_id, order_purchase_timestamp AS ts, order_month FROM ref_window
           WHERE customer_unique_id IS NOT NULL),
m AS (SELECT CAST(range AS DATE) AS month FROM range(
          (SELECT min(order_month) FROM o), (SELECT max(order_month) FROM o) + INTERVAL 1 DAY, INTERVAL 1 MONTH))
SELECT m.month,
       (SELECT count(DISTINCT customer_unique_id) FROM o
        WHERE o.ts > CAST(m.month AS TIMESTAMP) - INTERVAL 90 DAY AND o.ts <= CAST(last_day(m.month) AS TIMESTAMP)) AS active_buyers
FROM m
