WITH c AS (
    SELECT o.outcome,
           avg(CASE o.outcome WHEN 'retention_1' THEN retention_1 ELSE retention_7 END) FILTER (WHERE version = 'gate_30') AS p_c,
           count(*) FILTER (WHERE version = 'gate_30') AS n_c,
           count(*) FILTER (WHERE version = 'gate_40') AS n_t
    FROM ref_experiment, (VALUES ('retention_1'), ('retention_7')) o(outcome) GROUP BY o.outcome
),
h AS (SELECT outcome, p_c, (1.959963984540054 + 0.8416212335729143) / sqrt(n_c * n_t / (n_c + n_t)) AS h FROM c)
SELECT outcome, h, p_c - pow(sin(asin(sqrt(p_c)) - h / 2), 2) AS mde FROM h
