WITH winners AS (
  SELECT * FROM line_feed WHERE op = 'upsert' AND line_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY seq DESC) = 1
), written AS (
  SELECT w.line_id AS id, w.order_id, w.product_id, w.quantity, coalesce(w.unit_price, p.price) AS unit_price
  FROM winners w JOIN shop_orders o ON o.id = w.order_id JOIN shop_products p ON p.id = w.product_id
), lines AS (
  SELECT * FROM shop_order_lines ANTI JOIN written USING (id) UNION ALL SELECT * FROM written
), touched AS (
  SELECT order_id FROM written UNION SELECT order_id FROM shop_order_lines SEMI JOIN written USING (id)
)
SELECT o.id AS order_id, count(l.id) AS line_count, coalesce(sum(l.quantity), 0)::BIGINT AS units,
       t.order_id IS NOT NULL AS refreshed,
       if(refreshed, coalesce(sum(l.quantity * l.unit_price), 0), o.total_amount)::DECIMAL(18, 2) AS total_amount
FROM shop_orders o LEFT JOIN lines l ON l.order_id = o.id LEFT JOIN touched t ON t.order_id = o.id
GROUP BY o.id, o.total_amount, t.order_id
