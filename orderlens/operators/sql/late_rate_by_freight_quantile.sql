WITH v AS (SELECT freight_value, is_late FROM ref_orders WHERE is_delivered AND freight_value IS NOT NULL),
e AS (
    SELECT quantile_cont(freight_value, 0.0) AS e0, quantile_cont(freight_value, 0.25) AS e1,
           quantile_cont(freight_value, 0.5) AS e2, quantile_cont(freight_value, 0.75) AS e3,
           quantile_cont(freight_value, 1.0) AS e4
    FROM v
),
b AS (
    SELECT 1 + CAST(freight_value > e1 AS INTEGER) + CAST(freight_value > e2 AS INTEGER)
             + CAST(freight_value > e3 AS INTEGER) AS bin, is_late
    FROM v, e
),
agg AS (SELECT bin, count(*) AS orders, 100.0 * avg(CAST(is_late AS INTEGER)) AS late_pct FROM b GROUP BY bin)
SELECT CAST(r.bin AS INTEGER) AS bin,
       CASE r.bin WHEN 1 THEN e0 WHEN 2 THEN e1 WHEN 3 THEN e2 ELSE e3 END AS lower,
       CASE r.bin WHEN 1 THEN e1 WHEN 2 THEN e2 WHEN 3 THEN e3 ELSE e4 END AS upper,
       coalesce(agg.orders, 0) AS orders, agg.late_pct
FROM (SELECT range AS bin FROM range(1, 5)) r CROSS JOIN e LEFT JOIN agg ON agg.bin = r.bin
