WITH f AS (SELECT customer_unique_id, min(order_purchase_timestamp) AS first_ts FROM ref_orders
           WHERE customer_unique_id IS NOT NULL GROUP BY 1),
g AS (
    SELECT least((epoch_us(min(o.order_purchase_timestamp)) - epoch_us(any_value(f.first_ts))) / 86400000000.0, 365.0) AS x
    FROM f JOIN ref_orders o ON o.customer_unique_id = f.customer_unique_id AND o.order_purchase_timestamp > f.first_ts
    GROUP BY f.customer_unique_id
),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 40.0 AS width FROM g),
b AS (SELECT CASE WHEN s.width > 0 THEN least(CAST(floor((x - s.lo) / s.width) AS INTEGER) + 1, 40) ELSE 1 END AS bin,
             count(*) AS c FROM g, s GROUP BY 1)
SELECT CAST(r.bin AS INTEGER) AS bin, s.lo + (r.bin - 1) * s.width AS lower,
       CASE WHEN r.bin = 40 THEN s.hi ELSE s.lo + r.bin * s.width END AS upper,
       coalesce(b.c, 0) AS n_in_bin,
       CASE WHEN s.width > 0 THEN coalesce(b.c, 0) / (s.n * s.width) END AS density
FROM (SELECT range AS bin FROM range(1, 41)) r CROSS JOIN s LEFT JOIN b ON b.bin = r.bin
WHERE s.n > 0
