WITH stages(stage_index, stage) AS (
    VALUES (1, 'created'), (2, 'approved'), (3, 'invoiced'), (4, 'processing'), (5, 'shipped'), (6, 'delivered')
),
counts AS (
    SELECT s.stage_index, s.stage,
           (SELECT count(*) FROM ref_orders o JOIN stages t ON o.order_status = t.stage
            WHERE t.stage_index >= s.stage_index) AS orders
    FROM stages s
)
SELECT CAST(stage_index AS INTEGER) AS stage_index, stage, orders,
       coalesce(round_even(100.0 * orders / nullif(first_value(orders) OVER (ORDER BY stage_index), 0) * 10, 0) / 10, 0.0) AS pct_of_top,
       lag(orders) OVER (ORDER BY stage_index) - orders AS step_loss
FROM counts
