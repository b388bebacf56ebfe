WITH order_winners AS (
  SELECT * FROM order_feed WHERE op IN ('update', 'delete')
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
), updates AS (
  SELECT * FROM order_winners
  WHERE op = 'update' AND (customer_id IS NULL OR customer_id IN (SELECT id FROM shop_customers))
), surviving AS (
  SELECT o.id, coalesce(u.customer_id, o.customer_id) AS customer_id,
         coalesce(u.ordered_at, o.ordered_at) AS ordered_at,
         coalesce(u.payment_type, o.payment_type) AS payment_type, o.total_amount
  FROM shop_orders o LEFT JOIN updates u ON u.order_id = o.id
  WHERE NOT EXISTS (FROM order_winners w WHERE w.order_id = o.id AND w.op = 'delete')
), line_winners AS (
  SELECT * FROM line_feed WHERE op IN ('upsert', 'delete') AND line_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY seq DESC) = 1
), written AS (
  SELECT w.line_id AS id, w.order_id, w.product_id, w.quantity, coalesce(w.unit_price, p.price) AS unit_price
  FROM line_winners w JOIN surviving o ON o.id = w.order_id JOIN shop_products p ON p.id = w.product_id
  WHERE w.op = 'upsert'
), removed AS (
  SELECT id FROM written UNION SELECT line_id FROM line_winners WHERE op = 'delete'
), lines AS (
  SELECT * FROM shop_order_lines ANTI JOIN removed USING (id) UNION ALL SELECT * FROM written
), touched AS (
  SELECT order_id FROM written UNION SELECT order_id FROM shop_order_lines SEMI JOIN removed USING (id)
)
SELECT o.id AS order_id, o.customer_id, o.ordered_at, o.payment_type, count(l.id) AS line_count,
       if(t.order_id IS NULL, o.total_amount, coalesce(sum(l.quantity * l.unit_price), 0))::DECIMAL(18, 2)
       AS total_amount
FROM surviving o LEFT JOIN lines l ON l.order_id = o.id LEFT JOIN touched t ON t.order_id = o.id
GROUP BY o.id, o.customer_id, o.ordered_at, o.payment_type, o.total_amount, t.order_id
