WITH c AS (
    SELECT o.outcome, e.version, count(*) AS n,
           CAST(sum(CASE o.outcome WHEN 'retention_1' THEN retention_1 ELSE retention_7 END) AS BIGINT) AS successes
    FROM ref_experiment e, (VALUES ('retention_1'), ('retention_7')) o(outcome)
    WHERE e.version IN ('gate_30', 'gate_40') GROUP BY o.outcome, e.version
),
p AS (SELECT *, successes / n AS rate, 1.959963984540054 AS z FROM c)
SELECT outcome, version, n, successes, rate,
       (rate + z * z / (2 * n) - z * sqrt(rate * (1 - rate) / n + z * z / (4.0 * n * n))) / (1 + z * z / n) AS lower,
       (rate + z * z / (2 * n) + z * sqrt(rate * (1 - rate) / n + z * z / (4.0 * n * n))) / (1 + z * z / n) AS upper
FROM p
