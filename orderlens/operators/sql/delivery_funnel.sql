WITH c AS (
    SELECT count(*) AS purchased, count(*) FILTER (WHERE is_delivered) AS delivered,
           count(*) FILTER (WHERE is_delivered) - count(*) FILTER (WHERE is_delivered AND is_late) AS on_time
    FROM ref_orders
)
SELECT 'purchased' AS stage, purchased AS orders, 100.0 * purchased / nullif(purchased, 0) AS pct_of_purchased,
       CAST(NULL AS DOUBLE) AS pct_of_delivered FROM c
UNION ALL
SELECT 'delivered', delivered, 100.0 * delivered / nullif(purchased, 0), 100.0 * delivered / nullif(delivered, 0) FROM c
UNION ALL
SELECT 'on_time', on_time, 100.0 * on_time / nullif(purchased, 0), 100.0 * on_time / nullif(delivered, 0) FROM c
