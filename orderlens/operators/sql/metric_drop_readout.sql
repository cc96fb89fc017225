WITH m AS (SELECT order_month, avg_review AS v, strftime(order_month, '%Y-%m') AS ym, on_time_rate FROM ref_monthly),
b AS (SELECT avg(v) AS baseline FROM m WHERE ym NOT IN ('2018-02', '2018-03', '2017-11', '2016-09', '2016-10', '2016-12')),
t AS (SELECT v AS trough, order_month AS trough_month FROM m WHERE v IS NOT NULL ORDER BY v, order_month LIMIT 1),
g AS (
    SELECT avg(review_score) FILTER (WHERE NOT is_late) - avg(review_score) FILTER (WHERE is_late) AS review_gap,
           avg(CAST(review_score = 1.0 AS INTEGER)) FILTER (WHERE is_late)
             - avg(CAST(review_score = 1.0 AS INTEGER)) FILTER (WHERE NOT is_late) AS one_star_gap
    FROM ref_rated
),
cr AS (SELECT covar_samp(on_time_rate, v) / nullif(stddev_samp(on_time_rate) * stddev_samp(v), 0) AS corr_on_time
       FROM m WHERE on_time_rate IS NOT NULL AND v IS NOT NULL),
k AS (SELECT *, strftime(order_month, '%Y-%m') AS ym FROM ref_known),
x AS (
    SELECT CAST(round_even(
             coalesce(sum(CAST(is_late AS INTEGER)) FILTER (WHERE ym IN ('2018-02', '2018-03')), 0)
             - count(*) FILTER (WHERE ym IN ('2018-02', '2018-03'))
               * avg(CAST(is_late AS INTEGER)) FILTER (WHERE ym NOT IN ('2018-02', '2018-03', '2017-11')), 0) AS BIGINT) AS excess_late
    FROM k
),
s AS (
    SELECT customer_state AS segment,
           avg(review_score) FILTER (WHERE strftime(order_month, '%Y-%m') IN ('2018-02', '2018-03'))
             - avg(review_score) FILTER (WHERE year(order_month) = 2017) AS delta,
           count(*) FILTER (WHERE strftime(order_month, '%Y-%m') IN ('2018-02', '2018-03')) AS n
    FROM ref_rated WHERE customer_state IS NOT NULL GROUP BY customer_state
),
w AS (SELECT arg_min(segment, (delta, segment)) AS worst_state FROM s WHERE delta IS NOT NULL AND n >= 100)
SELECT b.baseline, t.trough, t.trough_month, (b.baseline - t.trough) / nullif(b.baseline, 0) * 100 AS drop_pct,
       g.review_gap, g.one_star_gap, cr.corr_on_time, x.excess_late,
       CAST(round_even(x.excess_late * g.one_star_gap, 0) AS BIGINT) AS extra_one_star,
       CAST(round_even(x.excess_late * g.review_gap, 0) AS BIGINT) AS stars_lost, w.worst_state
FROM b LEFT JOIN t ON true, g, cr, x, w
