WITH c AS (
    SELECT o.outcome,
           avg(CASE o.outcome WHEN 'retention_1' THEN retention_1 ELSE retention_7 END) FILTER (WHERE version = 'gate_30') AS p_c,
           avg(CASE o.outcome WHEN 'retention_1' THEN retention_1 ELSE retention_7 END) FILTER (WHERE version = 'gate_40') AS p_t,
           count(*) FILTER (WHERE version = 'gate_30') AS n_c,
           count(*) FILTER (WHERE version = 'gate_40') AS n_t
    FROM ref_experiment, (VALUES ('retention_1'), ('retention_7')) o(outcome) GROUP BY o.outcome
),
d AS (SELECT outcome, p_c - p_t AS diff, sqrt(p_c * (1 - p_c) / n_c + p_t * (1 - p_t) / n_t) AS se FROM c)
SELECT outcome, diff, se, diff - 1.959963984540054 * se AS lower, diff + 1.959963984540054 * se AS upper,
       (diff - 1.959963984540054 * se > 0) OR (diff + 1.959963984540054 * se < 0) AS excludes_zero
FROM d
