WITH v AS (SELECT version, least(sum_gamerounds, 200.0) AS x FROM ref_experiment WHERE version IN ('gate_30', 'gate_40')),
s AS (SELECT version, min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 50.0 AS width FROM v GROUP BY version),
b AS (
    SELECT v.version,
           CASE WHEN s.width > 0 THEN least(CAST(floor((x - s.lo) / s.width) AS INTEGER) + 1, 50) ELSE 1 END AS bin,
           count(*) AS c
    FROM v JOIN s ON v.version = s.version GROUP BY 1, 2
)
SELECT s.version, CAST(r.bin AS INTEGER) AS bin, s.lo + (r.bin - 1) * s.width AS lower,
       CASE WHEN r.bin = 50 THEN s.hi ELSE s.lo + r.bin * s.width END AS upper,
       coalesce(b.c, 0) AS n_in_bin,
       CASE WHEN s.width > 0 THEN coalesce(b.c, 0) / (s.n * s.width) END AS density
FROM s CROSS JOIN (SELECT range AS bin FROM range(1, 51)) r LEFT JOIN b ON b.version = s.version AND b.bin = r.bin
