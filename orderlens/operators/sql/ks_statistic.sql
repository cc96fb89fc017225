-- Normal CDF through erf (see sample_ratio_check.sql for the series), per distinct value.
WITH x AS (SELECT delivery_days AS v FROM ref_rated WHERE delivery_days > 0),
fit AS (SELECT count(*) AS n, avg(v) AS mu, stddev_pop(v) AS sd, stddev_pop(ln(v)) AS shape, avg(ln(v)) AS ln_scale FROM x),
d AS (SELECT v, count(*) AS t FROM x GROUP BY v),
c AS (SELECT v, t, sum(t) OVER (ORDER BY v) AS cum FROM d),
z AS (SELECT c.*, fit.n, (v - fit.mu) / fit.sd AS zn, (ln(v) - fit.ln_scale) / fit.shape AS zl FROM c, fit),
f AS (
    SELECT *, (1 + (CASE WHEN abs(zn / sqrt(2.0)) >= 6 THEN sign(zn / sqrt(2.0)) WHEN zn / sqrt(2.0) = 0 THEN 0.0 ELSE sign(zn / sqrt(2.0)) * (SELECT sum(exp((k + 0.5) * ln((zn / sqrt(2.0)) * (zn / sqrt(2.0))) - (zn / sqrt(2.0)) * (zn / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(0, 200) t(k)) END)) / 2 AS f_norm, (1 + (CASE WHEN abs(zl / sqrt(2.0)) >= 6 THEN sign(zl / sqrt(2.0)) WHEN zl / sqrt(2.0) = 0 THEN 0.0 ELSE sign(zl / sqrt(2.0)) * (SELECT sum(exp((k + 0.5) * ln((zl / sqrt(2.0)) * (zl / sqrt(2.0))) - (zl / sqrt(2.0)) * (zl / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(0, 200) t(k)) END)) / 2 AS f_ln FROM z
)
SELECT 'lognormal' AS family, max(greatest(cum / n - f_ln, f_ln - (cum - t) / n)) AS d FROM f
UNION ALL
SELECT 'normal', max(greatest(cum / n - f_norm, f_norm - (cum - t) / n)) FROM f
