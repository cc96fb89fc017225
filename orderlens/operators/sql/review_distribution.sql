SELECT review_score, count(*) AS orders,
       (SELECT avg(review_score) FROM ref_window) AS overall_mean
FROM ref_window WHERE review_score IS NOT NULL GROUP BY review_score
