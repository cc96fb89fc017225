WITH k AS (SELECT *, strftime(order_month, '%Y-%m') AS ym FROM ref_known),
b AS (
    SELECT avg(CAST(is_late AS INTEGER)) FILTER (WHERE ym NOT IN ('2018-02', '2018-03', '2017-11')) AS base_late_rate,
           count(*) FILTER (WHERE ym IN ('2018-02', '2018-03')) AS incident_orders,
           CAST(coalesce(sum(CAST(is_late AS INTEGER)) FILTER (WHERE ym IN ('2018-02', '2018-03')), 0) AS BIGINT) AS incident_late
    FROM k
),
g AS (
    SELECT avg(review_score) FILTER (WHERE NOT is_late) - avg(review_score) FILTER (WHERE is_late) AS review_gap,
           avg(CAST(review_score = 1.0 AS INTEGER)) FILTER (WHERE is_late)
             - avg(CAST(review_score = 1.0 AS INTEGER)) FILTER (WHERE NOT is_late) AS one_star_gap
    FROM ref_rated
),
e AS (SELECT *, CAST(round_even(incident_late - incident_orders * base_late_rate, 0) AS BIGINT) AS excess_late FROM b)
SELECT base_late_rate, incident_orders, incident_late, excess_late,
       CAST(round_even(excess_late * one_star_gap, 0) AS BIGINT) AS extra_one_star,
       CAST(round_even(excess_late * review_gap, 0) AS BIGINT) AS stars_lost
FROM e, g
