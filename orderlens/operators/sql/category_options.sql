SELECT category, count(*) AS orders FROM ref_window WHERE category IS NOT NULL
GROUP BY category ORDER BY orders DESC, category ASC LIMIT 25
