WITH d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(*) AS k FROM ref_window GROUP BY 1),
s AS (SELECT min(k) AS lo, max(k) AS hi, avg(k) AS lam, count(*) AS n_days FROM d),
c AS (SELECT k, count(*) AS days FROM d GROUP BY k)
SELECT CAST(r.k AS BIGINT) AS orders_per_day, coalesce(c.days, 0) AS days, coalesce(c.days, 0) / s.n_days AS observed_share,
       exp(r.k * ln(s.lam) - s.lam - lgamma(r.k + 1)) AS poisson_pmf
FROM s, (SELECT range AS k FROM range((SELECT lo FROM s), (SELECT hi FROM s) + 1)) r LEFT JOIN c ON c.k = r.k
