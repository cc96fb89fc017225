WITH s AS (
    SELECT customer_state, count(*) AS n, avg(CAST(is_late AS INTEGER)) AS late_rate
    FROM ref_orders WHERE is_delivered AND customer_state IS NOT NULL
    GROUP BY customer_state HAVING count(*) >= 500
),
o AS (SELECT avg(CAST(is_late AS INTEGER)) AS overall_rate FROM ref_orders WHERE is_delivered),
best AS (SELECT 'best' AS list, * FROM s ORDER BY late_rate ASC NULLS LAST, customer_state LIMIT 6),
worst AS (SELECT 'worst' AS list, * FROM s ORDER BY late_rate DESC NULLS LAST, customer_state LIMIT 8)
SELECT list, customer_state, n, late_rate, overall_rate FROM (SELECT * FROM best UNION ALL SELECT * FROM worst), o
