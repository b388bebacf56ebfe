SELECT p.*, EXISTS (FROM shop_order_lines l WHERE l.product_id = p.id) AS ever_sold
FROM shop_products p
WHERE NOT EXISTS (
  FROM shop_order_lines l JOIN shop_orders o ON o.id = l.order_id
  WHERE l.product_id = p.id AND o.ordered_at >= TIMESTAMP '2025-01-15' AND o.ordered_at < TIMESTAMP '2025-04-15'
)
