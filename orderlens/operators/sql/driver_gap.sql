WITH g AS (
    SELECT CASE WHEN is_late THEN 'late' ELSE 'on_time' END AS "group", avg(review_score) AS mean_review,
           count(*) AS n, avg(CAST(review_score = 1.0 AS INTEGER)) AS one_star_share
    FROM ref_rated GROUP BY 1
)
SELECT g."group", g.mean_review, g.n, g.one_star_share,
       (SELECT mean_review FROM g WHERE "group" = 'on_time') - (SELECT mean_review FROM g WHERE "group" = 'late') AS review_gap,
       (SELECT one_star_share FROM g WHERE "group" = 'late') - (SELECT one_star_share FROM g WHERE "group" = 'on_time') AS one_star_gap
FROM g
