-- Normal tails through erf (see sample_ratio_check.sql for the series); z* = 1.959963984540054,
-- the 0.8 normal quantile is 0.8416212335729143.
WITH c AS (
    SELECT o.outcome, o.i,
           count(*) FILTER (WHERE version = 'gate_30') AS n_c, count(*) FILTER (WHERE version = 'gate_40') AS n_t,
           coalesce(sum(CASE o.outcome WHEN 'retention_1' THEN retention_1 ELSE retention_7 END)
                FILTER (WHERE version = 'gate_30'), 0) AS x_c,
           coalesce(sum(CASE o.outcome WHEN 'retention_1' THEN retention_1 ELSE retention_7 END)
                FILTER (WHERE version = 'gate_40'), 0) AS x_t
    FROM ref_experiment, (VALUES ('retention_1', 0), ('retention_7', 1)) o(outcome, i)
    WHERE version IN ('gate_30', 'gate_40') GROUP BY o.outcome, o.i
),
srm AS (
    SELECT (pow(n_c - (n_c + n_t) / 2.0, 2) + pow(n_t - (n_c + n_t) / 2.0, 2)) / ((n_c + n_t) / 2.0) AS chi2
    FROM (SELECT count(*) FILTER (WHERE version = 'gate_30') AS n_c, count(*) FILTER (WHERE version = 'gate_40') AS n_t
          FROM ref_experiment)
),
srm_p AS (SELECT 1.0 - (CASE WHEN abs(sqrt(chi2 / 2.0)) >= 6 THEN sign(sqrt(chi2 / 2.0)) WHEN sqrt(chi2 / 2.0) = 0 THEN 0.0 ELSE sign(sqrt(chi2 / 2.0)) * (SELECT sum(exp((k + 0.5) * ln((sqrt(chi2 / 2.0)) * (sqrt(chi2 / 2.0))) - (sqrt(chi2 / 2.0)) * (sqrt(chi2 / 2.0)) - lgamma(k + 1.5))) FROM range(0, 200) t(k)) END) AS srm_p_value FROM srm),
r AS (
    SELECT *, x_c / n_c AS p_c, x_t / n_t AS p_t, (x_c + x_t) / (n_c + n_t) AS pooled,
           1.959963984540054 AS zs FROM c
),
z AS (
    SELECT *, (p_c - p_t) / nullif(sqrt(pooled * (1 - pooled) * (1.0 / n_c + 1.0 / n_t)), 0) AS z,
           sqrt(p_c * (1 - p_c) / n_c + p_t * (1 - p_t) / n_t) AS se,
           2 * asin(sqrt(p_c)) - 2 * asin(sqrt(p_t)) AS h, sqrt(n_c * n_t / (n_c + n_t)) AS s
    FROM r
),
w AS (
    SELECT *,
           (p_c + zs * zs / (2 * n_c) - zs * sqrt(p_c * (1 - p_c) / n_c + zs * zs / (4.0 * n_c * n_c))) / (1 + zs * zs / n_c) AS c_lower,
           (p_c + zs * zs / (2 * n_c) + zs * sqrt(p_c * (1 - p_c) / n_c + zs * zs / (4.0 * n_c * n_c))) / (1 + zs * zs / n_c) AS c_upper,
           (p_t + zs * zs / (2 * n_t) - zs * sqrt(p_t * (1 - p_t) / n_t + zs * zs / (4.0 * n_t * n_t))) / (1 + zs * zs / n_t) AS t_lower,
           (p_t + zs * zs / (2 * n_t) + zs * sqrt(p_t * (1 - p_t) / n_t + zs * zs / (4.0 * n_t * n_t))) / (1 + zs * zs / n_t) AS t_upper,
           abs(h) * s - zs AS a1, -abs(h) * s - zs AS a2,
           (zs + 0.8416212335729143) / s AS h_mde
    FROM z
),
f AS (
    SELECT *, 1.0 - (CASE WHEN abs(abs(z) / sqrt(2.0)) >= 6 THEN sign(abs(z) / sqrt(2.0)) WHEN abs(z) / sqrt(2.0) = 0 THEN 0.0 ELSE sign(abs(z) / sqrt(2.0)) * (SELECT sum(exp((k + 0.5) * ln((abs(z) / sqrt(2.0)) * (abs(z) / sqrt(2.0))) - (abs(z) / sqrt(2.0)) * (abs(z) / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(0, 200) t(k)) END) AS p_value,
           (1 + (CASE WHEN abs(a1 / sqrt(2.0)) >= 6 THEN sign(a1 / sqrt(2.0)) WHEN a1 / sqrt(2.0) = 0 THEN 0.0 ELSE sign(a1 / sqrt(2.0)) * (SELECT sum(exp((k + 0.5) * ln((a1 / sqrt(2.0)) * (a1 / sqrt(2.0))) - (a1 / sqrt(2.0)) * (a1 / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(0, 200) t(k)) END)) / 2 + (1 + (CASE WHEN abs(a2 / sqrt(2.0)) >= 6 THEN sign(a2 / sqrt(2.0)) WHEN a2 / sqrt(2.0) = 0 THEN 0.0 ELSE sign(a2 / sqrt(2.0)) * (SELECT sum(exp((k + 0.5) * ln((a2 / sqrt(2.0)) * (a2 / sqrt(2.0))) - (a2 / sqrt(2.0)) * (a2 / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(0, 200) t(k)) END)) / 2 AS power
    FROM w
)
SELECT outcome, srm_p_value, p_c, p_t, p_c - p_t AS diff, (p_t - p_c) / nullif(p_c, 0) AS lift, z, p_value,
       c_lower, c_upper, t_lower, t_upper, (p_c - p_t) - zs * se AS diff_lower, (p_c - p_t) + zs * se AS diff_upper,
       power, p_c - pow(sin(asin(sqrt(p_c)) - h_mde / 2), 2) AS mde, p_value < 0.05 AS significant
FROM f, srm_p ORDER BY i
