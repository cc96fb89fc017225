SELECT version, count(*) AS units, avg(retention_1) AS retention_1_rate, avg(retention_7) AS retention_7_rate,
       avg(sum_gamerounds) AS mean_rounds, quantile_cont(sum_gamerounds, 0.5) AS median_rounds
FROM ref_experiment WHERE version IN ('gate_30', 'gate_40') GROUP BY version
