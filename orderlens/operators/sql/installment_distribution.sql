SELECT CAST(least(payment_installments, 12) AS INTEGER) AS installments, count(*) AS orders
FROM ref_window WHERE payment_installments >= 1 GROUP BY 1
