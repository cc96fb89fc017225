WITH c AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE order_status = 'delivered') AS delivered,
           count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS failed
    FROM ref_window
)
SELECT total, delivered, total - delivered - failed AS in_progress, failed,
       round_even(100.0 * delivered / nullif(total, 0) * 10, 0) / 10 AS delivered_pct,
       round_even(100.0 * (total - delivered - failed) / nullif(total, 0) * 10, 0) / 10 AS in_progress_pct,
       round_even(100.0 * failed / nullif(total, 0) * 10, 0) / 10 AS failed_pct
FROM c
