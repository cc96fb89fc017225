WITH g AS (SELECT CASE WHEN is_late THEN 'late' ELSE 'on_time' END AS grp, review_score FROM ref_rated)
SELECT grp AS "group", review_score, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY grp) AS share
FROM g GROUP BY grp, review_score
