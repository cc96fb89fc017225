WITH r AS (SELECT *, epoch_us(order_purchase_timestamp) AS us FROM ref_window
           WHERE is_delivered AND review_score IS NOT NULL),
c AS (SELECT quantile_cont(us, 0.5) AS cut, avg(review_score) AS gmean FROM r),
cities AS (
    SELECT customer_city,
           avg(review_score) FILTER (WHERE us <= c.cut) AS p1,
           count(*) FILTER (WHERE us <= c.cut) AS n1,
           avg(review_score) FILTER (WHERE us > c.cut) AS p2
    FROM r, c WHERE customer_city IS NOT NULL GROUP BY customer_city
),
k AS (SELECT * FROM cities WHERE n1 >= 30 AND p2 IS NOT NULL),
e AS (SELECT quantile_cont(p1, 0.2) AS e1, quantile_cont(p1, 0.4) AS e2, quantile_cont(p1, 0.6) AS e3,
             quantile_cont(p1, 0.8) AS e4, corr(p1, p2) AS corr_raw, covar_samp(p1, p2) AS cv,
             stddev_samp(p1) AS s1, stddev_samp(p2) AS s2 FROM k),
b AS (SELECT 1 + CAST(p1 > e1 AS INTEGER) + CAST(p1 > e2 AS INTEGER) + CAST(p1 > e3 AS INTEGER)
               + CAST(p1 > e4 AS INTEGER) AS quintile, p1, p2 FROM k, e),
q AS (SELECT quintile, avg(p1) AS p1, avg(p2) AS p2, count(*) AS cities FROM b GROUP BY quintile)
SELECT CAST(s.quintile AS INTEGER) AS quintile, q.p1, q.p2, coalesce(q.cities, 0) AS cities,
       abs(q.p2 - c.gmean) < abs(q.p1 - c.gmean) AS moved_toward_mean,
       e.cv / nullif(e.s1 * e.s2, 0) AS corr
FROM (SELECT range AS quintile FROM range(1, 6)) s LEFT JOIN q ON q.quintile = s.quintile, c, e
