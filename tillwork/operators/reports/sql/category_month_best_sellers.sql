WITH sold AS (
  SELECT date_trunc('month', o.ordered_at)::DATE AS order_month, p.category_id, l.product_id, p.name AS product_name,
         coalesce(sum(l.quantity), 0)::BIGINT AS units_sold
  FROM shop_order_lines l
  JOIN shop_orders o ON o.id = l.order_id
  JOIN shop_products p ON p.id = l.product_id
  JOIN shop_categories c ON c.id = p.category_id
  WHERE o.ordered_at IS NOT NULL
  GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY order_month, category_id ORDER BY units_sold DESC)::INT AS place
FROM sold
QUALIFY place <= 3
