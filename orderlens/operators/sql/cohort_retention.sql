WITH a AS (
    SELECT c.cohort_month,
           CAST(12 * (year(o.order_month) - year(c.cohort_month)) + month(o.order_month) - month(c.cohort_month) AS INTEGER) AS month_index,
           count(DISTINCT o.customer_unique_id) AS active
    FROM ref_orders o JOIN ref_customers c ON o.customer_unique_id = c.customer_unique_id
    GROUP BY 1, 2
),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM ref_customers GROUP BY cohort_month)
SELECT a.cohort_month, a.month_index, a.active, s.cohort_size,
       round_even(a.active / s.cohort_size * 10000, 0) / 10000 AS retention
FROM a JOIN s ON a.cohort_month = s.cohort_month
