WITH ref_retention AS (
    SELECT a.cohort_month, a.month_index, s.cohort_size, round_even(a.active / s.cohort_size * 10000, 0) / 10000 AS retention
    FROM (SELECT c.cohort_month,
                 12 * (year(o.order_month) - year(c.cohort_month)) + month(o.order_month) - month(c.cohort_month) AS month_index,
                 count(DISTINCT o.customer_unique_id) AS active
          FROM ref_orders o JOIN ref_customers c ON o.customer_unique_id = c.customer_unique_id GROUP BY 1, 2) a
    JOIN (SELECT cohort_month, count(*) AS cohort_size FROM ref_customers GROUP BY 1) s ON a.cohort_month = s.cohort_month
),
ref_triangle AS (
    SELECT strftime(cohort_month, '%Y-%m') AS cohort,
           max(retention) FILTER (WHERE month_index = 0) AS m0,
           max(retention) FILTER (WHERE month_index = 1) AS m1,
           max(retention) FILTER (WHERE month_index = 2) AS m2,
           max(retention) FILTER (WHERE month_index = 3) AS m3,
           max(retention) FILTER (WHERE month_index = 4) AS m4,
           max(retention) FILTER (WHERE month_index = 5) AS m5,
           max(retention) FILTER (WHERE month_index = 6) AS m6,
           max(retention) FILTER (WHERE month_index = 7) AS m7,
           max(retention) FILTER (WHERE month_index = 8) AS m8,
           max(retention) FILTER (WHERE month_index = 9) AS m9,
           max(retention) FILTER (WHERE month_index = 10) AS m10,
           max(retention) FILTER (WHERE month_index = 11) AS m11,
           max(retention) FILTER (WHERE month_index = 12) AS m12
    FROM ref_retention WHERE cohort_size >= 500 GROUP BY cohort_month
)
SELECT max(greatest(m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12)) AS peak_retention, avg(m1) AS month1_mean FROM ref_triangle
