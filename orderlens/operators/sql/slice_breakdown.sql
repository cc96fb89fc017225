WITH t AS (SELECT category AS name, count(*) AS orders FROM ref_window WHERE category IS NOT NULL
           GROUP BY category ORDER BY orders DESC, name ASC LIMIT 8)
SELECT name, orders, orders / max(orders) OVER () AS relative FROM t
