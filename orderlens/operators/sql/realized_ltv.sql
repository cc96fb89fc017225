WITH s AS (
    SELECT count(*) FILTER (WHERE NOT is_repeat) AS n1, avg(total_spend) FILTER (WHERE NOT is_repeat) AS s1,
           count(*) FILTER (WHERE is_repeat) AS n2, avg(total_spend) FILTER (WHERE is_repeat) AS s2,
           count(*) AS n3, avg(total_spend) AS s3
    FROM ref_customers
)
SELECT 'one_time' AS segment, n1 AS people, s1 AS avg_spend, s2 / nullif(s1, 0) AS ratio FROM s
UNION ALL SELECT 'repeat', n2, s2, s2 / nullif(s1, 0) FROM s
UNION ALL SELECT 'all', n3, s3, s2 / nullif(s1, 0) FROM s
