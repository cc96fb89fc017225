WITH p AS (
    SELECT 'on_time_rate' AS driver, on_time_rate AS x, avg_review AS y FROM ref_monthly
    UNION ALL SELECT 'avg_delivery_days', avg_delivery_days, avg_review FROM ref_monthly
),
c AS (
    SELECT driver, count(*) AS months, covar_samp(x, y) AS cv, stddev_samp(x) AS sx, stddev_samp(y) AS sy
    FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY driver
)
SELECT d.driver, coalesce(c.months, 0) AS months, c.cv / nullif(c.sx * c.sy, 0) AS corr
FROM (VALUES ('on_time_rate'), ('avg_delivery_days')) d(driver) LEFT JOIN c ON c.driver = d.driver
