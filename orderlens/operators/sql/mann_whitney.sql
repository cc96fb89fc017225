-- Mid-ranks from counts per distinct value; normal tail through erf (see sample_ratio_check.sql).
WITH v AS (SELECT version, CAST(sum_gamerounds AS DOUBLE) AS x FROM ref_experiment WHERE version IN ('gate_30', 'gate_40')),
d AS (SELECT x, count(*) AS t, count(*) FILTER (WHERE version = 'gate_30') AS t1 FROM v GROUP BY x),
r AS (SELECT *, sum(t) OVER (ORDER BY x) - t AS before FROM d),
a AS (
    SELECT CAST(sum(t1) AS BIGINT) AS n1, CAST(sum(t) - sum(t1) AS BIGINT) AS n2,
           sum(t1 * (before + (t + 1) / 2.0)) AS r1, sum(CAST(t AS DOUBLE) * t * t - t) AS ties
    FROM r
),
u AS (
    SELECT n1, n2, r1 - n1 * (n1 + 1) / 2.0 AS u,
           sqrt(CAST(n1 AS DOUBLE) * n2 / 12.0 * ((n1 + n2 + 1) - ties / ((n1 + n2) * (n1 + n2 - 1.0)))) AS sigma
    FROM a
),
z AS (SELECT n1, n2, u, (abs(u - n1 * n2 / 2.0) - 0.5) / nullif(sigma, 0) AS z FROM u)
SELECT n1, n2, u, z, least(1.0, 1.0 - (CASE WHEN abs(z / sqrt(2.0)) >= 6 THEN sign(z / sqrt(2.0)) WHEN z / sqrt(2.0) = 0 THEN 0.0 ELSE sign(z / sqrt(2.0)) * (SELECT sum(exp((k + 0.5) * ln((z / sqrt(2.0)) * (z / sqrt(2.0))) - (z / sqrt(2.0)) * (z / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(0, 200) t(k)) END)) AS p_value FROM z
