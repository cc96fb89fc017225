WITH x AS (SELECT delivery_days AS v FROM ref_rated WHERE delivery_days > 0),
m AS (SELECT count(*) AS n, avg(v) AS mean, stddev_pop(v) AS sd, stddev_pop(ln(v)) AS ln_shape,
             exp(avg(ln(v))) AS ln_scale, quantile_cont(v, 0.5) AS median FROM x),
k AS (SELECT avg(pow(v - m.mean, 3)) AS m3, avg(pow(v - m.mean, 2)) AS m2 FROM x, m)
SELECT n, mean, sd, ln_shape, ln_scale, median, m3 / pow(m2, 1.5) AS skewness FROM m, k
