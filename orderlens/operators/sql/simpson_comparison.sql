WITH s AS (
    SELECT customer_state AS st, avg(review_score) AS mean,
           avg(review_score) FILTER (WHERE NOT is_late) AS on_time,
           avg(review_score) FILTER (WHERE is_late) AS late,
           avg(CAST(is_late AS INTEGER)) AS late_rate
    FROM ref_rated WHERE customer_state IS NOT NULL GROUP BY customer_state
)
SELECT a.st AS state_a, b.st AS state_b, a.mean AS mean_a, b.mean AS mean_b,
       a.on_time AS on_time_a, b.on_time AS on_time_b, a.late AS late_a, b.late AS late_b,
       a.late_rate AS late_rate_a, b.late_rate AS late_rate_b,
       coalesce(
           (a.mean - b.mean) <> 0
           AND ((a.on_time - b.on_time > 0 AND a.late - b.late > 0 AND a.mean - b.mean < 0)
             OR (a.on_time - b.on_time < 0 AND a.late - b.late < 0 AND a.mean - b.mean > 0)),
           false) AS reversal
FROM s a JOIN s b ON a.st < b.st
