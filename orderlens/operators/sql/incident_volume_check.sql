WITH t AS (SELECT CAST(trunc(quantile_cont(orders, 0.5)) AS BIGINT) AS typical_orders FROM ref_monthly
           WHERE year(order_month) >= 2017)
SELECT order_month, orders, typical_orders FROM ref_monthly, t
WHERE strftime(order_month, '%Y-%m') IN ('2018-02', '2018-03')
