WITH x AS (SELECT delivery_days AS v FROM ref_rated WHERE delivery_days > 0)
SELECT quantile_cont(v, 0.95) AS empirical,
       exp(avg(ln(v))) * exp(stddev_pop(ln(v)) * 1.6448536269514722) AS lognormal,
       avg(v) + stddev_pop(v) * 1.6448536269514722 AS normal
FROM x
