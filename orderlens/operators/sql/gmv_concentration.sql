WITH s AS (SELECT seller_id, sum(price) AS gmv FROM ref_items GROUP BY seller_id),
c AS (SELECT quantile_cont(gmv, 0.99) AS cut FROM s)
SELECT c.cut, count(*) FILTER (WHERE s.gmv >= c.cut) AS n_sellers,
       coalesce(sum(s.gmv) FILTER (WHERE s.gmv >= c.cut), 0.0) / nullif(sum(s.gmv), 0) AS gmv_share
FROM s, c GROUP BY c.cut
