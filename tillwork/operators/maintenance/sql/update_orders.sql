WITH winners AS (
  SELECT * FROM order_feed WHERE op = 'update'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
), accepted AS (
  SELECT * FROM winners WHERE customer_id IS NULL OR customer_id IN (SELECT id FROM shop_customers)
)
SELECT o.id, coalesce(a.customer_id, o.customer_id) AS customer_id, coalesce(a.ordered_at, o.ordered_at) AS ordered_at,
       o.total_amount, coalesce(a.payment_type, o.payment_type) AS payment_type,
       CASE WHEN w.seq IS NULL THEN 'kept' WHEN a.seq IS NULL THEN 'missing_parent' ELSE 'updated' END AS outcome
FROM shop_orders o LEFT JOIN winners w ON w.order_id = o.id LEFT JOIN accepted a ON a.order_id = o.id
UNION ALL BY NAME
SELECT order_id AS id, if(order_id IS NULL, 'null_key', 'unknown_id') AS outcome
FROM winners w ANTI JOIN shop_orders o ON o.id = w.order_id
