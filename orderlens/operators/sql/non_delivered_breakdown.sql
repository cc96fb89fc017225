WITH t AS (
    SELECT count(*) AS all_rows,
           count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS terminal,
           count(*) FILTER (WHERE order_status <> 'delivered') AS non_delivered
    FROM ref_orders
)
SELECT order_status,
       CASE WHEN order_status IN ('canceled', 'unavailable') THEN 'terminal' ELSE 'in_flight' END AS kind,
       count(*) AS orders,
       round_even(100.0 * count(*) / any_value(t.all_rows) * 100, 0) / 100 AS pct_of_all,
       round_even(100.0 * any_value(t.terminal) / any_value(t.all_rows) * 100, 0) / 100 AS terminal_pct,
       round_even(100.0 * any_value(t.non_delivered) / any_value(t.all_rows) * 100, 0) / 100 AS non_delivered_pct
FROM ref_orders, t WHERE order_status <> 'delivered' GROUP BY order_status
