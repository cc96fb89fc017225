WITH s AS (
    SELECT i.seller_id, sum(i.price) AS gmv, avg(o.review_score) AS avg_review
    FROM ref_items i LEFT JOIN ref_orders o ON i.order_id = o.order_id GROUP BY i.seller_id
),
bands(band_index, band, lo, hi) AS (
    VALUES (1, '<3.0', 0.0, 3.0), (2, '3.0-3.5', 3.0, 3.5), (3, '3.5-4.0', 3.5, 4.0),
           (4, '4.0-4.5', 4.0, 4.5), (5, '4.5-5.0', 4.5, 5.01)
)
SELECT CAST(b.band_index AS INTEGER) AS band_index, b.band,
       100.0 * coalesce((SELECT sum(gmv) FROM s WHERE s.avg_review > b.lo AND s.avg_review <= b.hi), 0.0)
             / (SELECT sum(gmv) FROM s) AS gmv_pct
FROM bands b
