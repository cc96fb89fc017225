WITH s AS (
    SELECT customer_state AS segment,
           avg(review_score) FILTER (WHERE year(order_month) = 2017) AS baseline_mean,
           avg(review_score) FILTER (WHERE strftime(order_month, '%Y-%m') IN ('2018-02', '2018-03')) AS incident_mean,
           count(*) FILTER (WHERE strftime(order_month, '%Y-%m') IN ('2018-02', '2018-03')) AS n
    FROM ref_rated WHERE customer_state IS NOT NULL GROUP BY customer_state
),
k AS (SELECT *, incident_mean - baseline_mean AS delta FROM s
      WHERE baseline_mean IS NOT NULL AND incident_mean IS NOT NULL AND n >= 100)
SELECT segment, baseline_mean, incident_mean, n, delta,
       delta < (SELECT quantile_cont(delta, 0.5) FROM k) AS below_median
FROM k ORDER BY delta, segment
