SELECT quantile_cont(delivery_days, 0.5) AS median_days, avg(delivery_days) AS mean_days,
       quantile_cont(delivery_days, 0.9) AS p90_days, max(delivery_days) AS max_days,
       quantile_cont(estimated_days, 0.5) AS median_promised_days
FROM ref_orders WHERE is_delivered AND delivery_days IS NOT NULL
