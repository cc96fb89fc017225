-- Two-sided normal tail through erf (see sample_ratio_check.sql for the series).
WITH c AS (
    SELECT o.outcome, o.i,
           count(*) FILTER (WHERE version = 'gate_30') AS n_c, count(*) FILTER (WHERE version = 'gate_40') AS n_t,
           CAST(coalesce(sum(CASE o.outcome WHEN 'retention_1' THEN retention_1 ELSE retention_7 END)
                FILTER (WHERE version = 'gate_30'), 0) AS BIGINT) AS x_c,
           CAST(coalesce(sum(CASE o.outcome WHEN 'retention_1' THEN retention_1 ELSE retention_7 END)
                FILTER (WHERE version = 'gate_40'), 0) AS BIGINT) AS x_t
    FROM ref_experiment, (VALUES ('retention_1', 0), ('retention_7', 1)) o(outcome, i)
    WHERE version IN ('gate_30', 'gate_40') GROUP BY o.outcome, o.i
),
r AS (
    SELECT *, x_c / n_c AS p_c, x_t / n_t AS p_t, (x_c + x_t) / (n_c + n_t) AS pooled FROM c
),
z AS (
    SELECT *, (p_c - p_t) / nullif(sqrt(pooled * (1 - pooled) * (1.0 / n_c + 1.0 / n_t)), 0) AS z FROM r
)
SELECT outcome, n_c, n_t, x_c, x_t, p_c, p_t, p_c - p_t AS diff, (p_t - p_c) / nullif(p_c, 0) AS lift, z,
       1.0 - (CASE WHEN abs(abs(z) / sqrt(2.0)) >= 6 THEN sign(abs(z) / sqrt(2.0)) WHEN abs(z) / sqrt(2.0) = 0 THEN 0.0 ELSE sign(abs(z) / sqrt(2.0)) * (SELECT sum(exp((k + 0.5) * ln((abs(z) / sqrt(2.0)) * (abs(z) / sqrt(2.0))) - (abs(z) / sqrt(2.0)) * (abs(z) / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(0, 200) t(k)) END) AS p_value
FROM z ORDER BY i
