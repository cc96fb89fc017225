WITH v AS (SELECT least(delivery_days, 60.0) AS x FROM ref_orders WHERE is_delivered AND delivery_days IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 50.0 AS width FROM v),
b AS (
    SELECT CASE WHEN s.width > 0 THEN least(CAST(floor((x - s.lo) / s.width) AS INTEGER) + 1, 50) ELSE 1 END AS bin,
           count(*) AS c
    FROM v, s GROUP BY 1
)
SELECT CAST(r.bin AS INTEGER) AS bin, s.lo + (r.bin - 1) * s.width AS lower,
       CASE WHEN r.bin = 50 THEN s.hi ELSE s.lo + r.bin * s.width END AS upper,
       coalesce(b.c, 0) AS n_in_bin,
       CASE WHEN s.width > 0 THEN coalesce(b.c, 0) / (s.n * s.width) END AS density
FROM (SELECT range AS bin FROM range(1, 51)) r CROSS JOIN s LEFT JOIN b ON b.bin = r.bin
WHERE s.n > 0
