WITH k AS (
    SELECT round_even((1.0 - avg(CASE WHEN is_delivered AND is_late IS NOT NULL THEN CAST(is_late AS INTEGER) END)) * 10000, 0) / 10000 AS on_time_rate,
           round_even(avg(review_score) * 1000, 0) / 1000 AS avg_review
    FROM ref_window
),
r AS (SELECT round_even(avg(CAST(is_repeat AS INTEGER)) * 10000, 0) / 10000 AS repeat_rate FROM ref_customers)
SELECT 'repeat_rate' AS metric, 100.0 * repeat_rate AS score FROM r
UNION ALL SELECT 'on_time_rate', 100.0 * on_time_rate FROM k
UNION ALL SELECT 'avg_review', 100.0 * avg_review / 5.0 FROM k
