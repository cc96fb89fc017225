WITH b(i, bucket) AS (VALUES (1, '1 order'), (2, '2 orders'), (3, '3+ orders')),
c AS (SELECT CASE WHEN n_orders = 1 THEN 1 WHEN n_orders = 2 THEN 2 ELSE 3 END AS i, count(*) AS people
      FROM ref_customers GROUP BY 1),
t AS (SELECT count(*) AS total, avg(CAST(is_repeat AS INTEGER)) AS repeat_rate FROM ref_customers)
SELECT b.bucket, coalesce(c.people, 0) AS people, coalesce(c.people, 0) / nullif(t.total, 0) AS share, t.repeat_rate
FROM b LEFT JOIN c ON b.i = c.i, t
