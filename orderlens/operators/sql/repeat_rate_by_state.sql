SELECT state, count(*) AS people, avg(CAST(is_repeat AS INTEGER)) AS repeat_rate
FROM ref_customers WHERE state IS NOT NULL GROUP BY state HAVING count(*) >= 500
ORDER BY repeat_rate DESC, state ASC LIMIT 10
