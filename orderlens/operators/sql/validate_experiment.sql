WITH t AS (SELECT * FROM ref_experiment),
r AS (
    SELECT 1 AS i, 'userid' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE userid IS NULL) AS n_failed FROM t
    UNION ALL SELECT 2, 'userid', 'unique',
        coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM t WHERE userid IS NOT NULL GROUP BY userid HAVING count(*) > 1)), 0)
    UNION ALL SELECT 3, 'version', 'not_null', count(*) FILTER (WHERE version IS NULL) FROM t
    UNION ALL SELECT 4, 'version', 'in_set', count(*) FILTER (WHERE version NOT IN ('gate_30', 'gate_40')) FROM t
    UNION ALL SELECT 5, 'sum_gamerounds', 'not_null', count(*) FILTER (WHERE sum_gamerounds IS NULL) FROM t
    UNION ALL SELECT 6, 'sum_gamerounds', 'between_0_10000', count(*) FILTER (WHERE sum_gamerounds < 0 OR sum_gamerounds > 10000) FROM t
    UNION ALL SELECT 7, 'retention_1', 'not_null', count(*) FILTER (WHERE retention_1 IS NULL) FROM t
    UNION ALL SELECT 8, 'retention_1', 'in_set', count(*) FILTER (WHERE retention_1 NOT IN (0, 1)) FROM t
    UNION ALL SELECT 9, 'retention_7', 'not_null', count(*) FILTER (WHERE retention_7 IS NULL) FROM t
    UNION ALL SELECT 10, 'retention_7', 'in_set', count(*) FILTER (WHERE retention_7 NOT IN (0, 1)) FROM t
)
SELECT 'experiment' AS table_name, column_name, check_name, CAST(n_failed AS BIGINT) AS n_failed FROM r ORDER BY i
