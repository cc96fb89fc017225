WITH a AS (
    SELECT avg(CAST(is_late AS INTEGER)) AS prior,
           avg(CAST(review_score = 1.0 AS INTEGER)) FILTER (WHERE is_late) AS p1_late,
           avg(CAST(review_score = 1.0 AS INTEGER)) FILTER (WHERE NOT is_late) AS p1_on_time,
           avg(CAST(review_score = 1.0 AS INTEGER)) AS p1
    FROM ref_rated
)
SELECT prior, p1_late, p1_on_time, p1, p1_late * prior / nullif(p1, 0) AS posterior,
       p1_late * prior / nullif(p1, 0) / nullif(prior, 0) AS lift
FROM a
