SELECT payment_type, count(*) AS orders,
       count(*) / (SELECT count(payment_type) FROM ref_window) AS share
FROM ref_window WHERE payment_type IS NOT NULL GROUP BY payment_type
