WITH m AS (SELECT order_month, avg_review AS v, strftime(order_month, '%Y-%m') AS ym FROM ref_monthly),
b AS (SELECT avg(v) AS baseline FROM m
      WHERE ym NOT IN ('2018-02', '2018-03', '2017-11', '2016-09', '2016-10', '2016-12')),
t AS (SELECT v AS trough, order_month AS trough_month FROM m WHERE v IS NOT NULL ORDER BY v, order_month LIMIT 1)
SELECT baseline, trough, trough_month, (baseline - trough) / nullif(baseline, 0) * 100 AS drop_pct
FROM b LEFT JOIN t ON true
