WITH g AS (
    SELECT count(*) FILTER (WHERE is_late) AS n1, count(*) FILTER (WHERE NOT is_late) AS n2,
           avg(review_score) FILTER (WHERE is_late) AS m1, avg(review_score) FILTER (WHERE NOT is_late) AS m2,
           var_samp(review_score) FILTER (WHERE is_late) AS v1, var_samp(review_score) FILTER (WHERE NOT is_late) AS v2
    FROM ref_rated
),
p AS (SELECT *, sqrt(((n1 - 1) * v1 + (n2 - 1) * v2) / nullif(n1 + n2 - 2, 0)) AS pooled_sd FROM g)
SELECT pooled_sd, (m1 - m2) / nullif(pooled_sd, 0) AS d FROM p
