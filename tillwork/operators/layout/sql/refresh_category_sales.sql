WITH winners AS (
  SELECT * FROM line_feed WHERE op IN ('upsert', 'delete') AND line_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY seq DESC) = 1
), lines AS (
  SELECT product_id, quantity, unit_price FROM shop_order_lines l ANTI JOIN winners w ON w.line_id = l.id
  UNION ALL
  SELECT product_id, quantity, unit_price FROM winners WHERE op = 'upsert'
), moves AS (
  SELECT product_id, arg_max(category_id, seq) AS category_id
  FROM catalog_feed
  WHERE op = 'set_category' AND category_id IN (SELECT id FROM shop_categories)
  GROUP BY product_id
), earlier AS (
  SELECT p.category_id AS id, sum(l.quantity) AS units, sum(l.quantity * l.unit_price) AS amount
  FROM shop_order_lines l JOIN shop_products p ON p.id = l.product_id
  GROUP BY 1
), later AS (
  SELECT coalesce(m.category_id, p.category_id) AS id,
         sum(l.quantity) AS units, sum(l.quantity * l.unit_price) AS amount
  FROM lines l JOIN shop_products p ON p.id = l.product_id LEFT JOIN moves m ON m.product_id = p.id
  GROUP BY 1
)
SELECT id AS category_id, coalesce(earlier.units, 0)::BIGINT AS old_units, coalesce(earlier.amount, 0) AS old_revenue,
       coalesce(later.units, 0)::BIGINT AS units_sold, coalesce(later.amount, 0) AS revenue
FROM shop_categories LEFT JOIN earlier USING (id) LEFT JOIN later USING (id)
