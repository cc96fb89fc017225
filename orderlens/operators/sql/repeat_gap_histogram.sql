WITH r AS (
    SELECT customer_unique_id, order_purchase_timestamp AS ts,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS rn
    FROM ref_orders WHERE customer_unique_id IS NOT NULL
),
g AS (
    SELECT least(floor((epoch_us(max(ts) FILTER (WHERE rn = 2)) - epoch_us(max(ts) FILTER (WHERE rn = 1))) / 86400000000.0), 365.0) AS x
    FROM r WHERE rn <= 2 GROUP BY customer_unique_id HAVING count(*) = 2
),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 36.0 AS width FROM g),
b AS (SELECT CASE WHEN s.width > 0 THEN least(CAST(floor((x - s.lo) / s.width) AS INTEGER) + 1, 36) ELSE 1 END AS bin,
             count(*) AS c FROM g, s GROUP BY 1)
SELECT CAST(q.bin AS INTEGER) AS bin, s.lo + (q.bin - 1) * s.width AS lower,
       CASE WHEN q.bin = 36 THEN s.hi ELSE s.lo + q.bin * s.width END AS upper,
       coalesce(b.c, 0) AS n_in_bin,
       CASE WHEN s.width > 0 THEN coalesce(b.c, 0) / (s.n * s.width) END AS density
FROM (SELECT range AS bin FROM range(1, 37)) q CROSS JOIN s LEFT JOIN b ON b.bin = q.bin
WHERE s.n > 0
