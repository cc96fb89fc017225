WITH sale AS (
    SELECT l.seller_id, l.price, CAST(date_trunc('month', o.t) AS DATE) AS month
    FROM order_lines l JOIN (SELECT order_id, min(order_purchase_timestamp) AS t FROM purchase_orders GROUP BY order_id) o
    ON l.order_id = o.order_id
),
cohort AS (SELECT seller_id, min(month) AS cohort_month FROM sale GROUP BY seller_id),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, s.month) AS INTEGER) AS month_index,
       count(DISTINCT s.seller_id) AS active, any_value(z.cohort_size) AS cohort_size,
       count(DISTINCT s.seller_id) / any_value(z.cohort_size) AS retention, sum(s.price) AS gmv
FROM sale s JOIN cohort c ON s.seller_id = c.seller_id JOIN size z ON z.cohort_month = c.cohort_month
GROUP BY 1, 2
