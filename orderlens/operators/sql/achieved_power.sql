-- Normal CDF through erf (see sample_ratio_check.sql for the series); z* = 1.959963984540054.
WITH c AS (
    SELECT o.outcome, o.i,
           avg(CASE o.outcome WHEN 'retention_1' THEN retention_1 ELSE retention_7 END) FILTER (WHERE version = 'gate_30') AS p_c,
           avg(CASE o.outcome WHEN 'retention_1' THEN retention_1 ELSE retention_7 END) FILTER (WHERE version = 'gate_40') AS p_t,
           count(*) FILTER (WHERE version = 'gate_30') AS n_c, count(*) FILTER (WHERE version = 'gate_40') AS n_t
    FROM ref_experiment, (VALUES ('retention_1', 0), ('retention_7', 1)) o(outcome, i)
    WHERE version IN ('gate_30', 'gate_40') GROUP BY o.outcome, o.i
),
h AS (
    SELECT outcome, i, 2 * asin(sqrt(p_c)) - 2 * asin(sqrt(p_t)) AS h, sqrt(n_c * n_t / (n_c + n_t)) AS s FROM c
),
a AS (SELECT *, abs(h) * s - 1.959963984540054 AS a1, -abs(h) * s - 1.959963984540054 AS a2 FROM h)
SELECT outcome, h,
       (1 + (CASE WHEN abs(a1 / sqrt(2.0)) >= 6 THEN sign(a1 / sqrt(2.0)) WHEN a1 / sqrt(2.0) = 0 THEN 0.0 ELSE sign(a1 / sqrt(2.0)) * (SELECT sum(exp((k + 0.5) * ln((a1 / sqrt(2.0)) * (a1 / sqrt(2.0))) - (a1 / sqrt(2.0)) * (a1 / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(0, 200) t(k)) END)) / 2 + (1 + (CASE WHEN abs(a2 / sqrt(2.0)) >= 6 THEN sign(a2 / sqrt(2.0)) WHEN a2 / sqrt(2.0) = 0 THEN 0.0 ELSE sign(a2 / sqrt(2.0)) * (SELECT sum(exp((k + 0.5) * ln((a2 / sqrt(2.0)) * (a2 / sqrt(2.0))) - (a2 / sqrt(2.0)) * (a2 / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(0, 200) t(k)) END)) / 2 AS power
FROM a ORDER BY i
