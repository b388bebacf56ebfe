SELECT c.*, EXISTS (FROM shop_orders o WHERE o.customer_id = c.id) AS ever_ordered
FROM shop_customers c
WHERE NOT EXISTS (
  FROM shop_orders o
  WHERE o.customer_id = c.id AND o.ordered_at >= TIMESTAMP '2025-01-15' AND o.ordered_at < TIMESTAMP '2025-04-15'
)
