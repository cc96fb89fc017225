-- erf(x) for the normal and one-degree chi-square tails: sum over k of
-- exp((k + 1/2) ln x^2 - x^2 - lgamma(k + 3/2)), equal to 1 beyond |x| = 6.
WITH c AS (
    SELECT count(*) FILTER (WHERE version = 'gate_30') AS n_c, count(*) FILTER (WHERE version = 'gate_40') AS n_t
    FROM ref_experiment
),
s AS (
    SELECT n_c, n_t, n_c + n_t AS n, n_c / (n_c + n_t) AS share_c, n_t / (n_c + n_t) AS share_t,
           (pow(n_c - (n_c + n_t) / 2.0, 2) + pow(n_t - (n_c + n_t) / 2.0, 2)) / ((n_c + n_t) / 2.0) AS chi2,
           abs(n_c - (n_c + n_t) / 2.0) / sqrt((n_c + n_t) / 4.0) AS distance_sd
    FROM c
),
p AS (SELECT *, 1.0 - (CASE WHEN abs(sqrt(chi2 / 2.0)) >= 6 THEN sign(sqrt(chi2 / 2.0)) WHEN sqrt(chi2 / 2.0) = 0 THEN 0.0 ELSE sign(sqrt(chi2 / 2.0)) * (SELECT sum(exp((k + 0.5) * ln((sqrt(chi2 / 2.0)) * (sqrt(chi2 / 2.0))) - (sqrt(chi2 / 2.0)) * (sqrt(chi2 / 2.0)) - lgamma(k + 1.5))) FROM range(0, 200) t(k)) END) AS p_value FROM s)
SELECT n_c, n_t, n, share_c, share_t, chi2, p_value, distance_sd, p_value >= 0.001 AS passed FROM p
