WITH d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(*) AS orders FROM ref_window GROUP BY 1)
SELECT count(*) AS days, avg(orders) AS mean, var_samp(orders) AS variance,
       var_samp(orders) / nullif(avg(orders), 0) AS ratio
FROM d
