WITH names AS (SELECT state_code, min(state_name) AS state_name FROM state_names GROUP BY state_code),
labelled AS (
    SELECT o.order_id,
           CASE WHEN o.customer_state IS NULL OR o.customer_state = '' THEN 'Unknown'
                ELSE coalesce(n.state_name, o.customer_state) END AS state_label,
           replace(coalesce(o.category, 'unknown'), '_', ' ') AS c
    FROM ref_orders o LEFT JOIN names n ON o.customer_state = n.state_code
)
SELECT order_id, state_label,
       array_to_string(list_transform(range(length(c)), lambda i:
           CASE WHEN regexp_full_match(c[i + 1], '[a-z]')
                     AND (i = 0 OR NOT regexp_full_match(c[i], '[A-Za-z0-9]'))
                THEN upper(c[i + 1]) ELSE c[i + 1] END), '') AS category_label
FROM labelled
