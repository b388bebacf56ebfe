WITH products AS (
  SELECT * FROM shop_products
  WHERE category_id IN (SELECT id FROM shop_categories) AND seller_id IN (SELECT id FROM shop_sellers)
), headers AS (
  SELECT * FROM shop_orders WHERE customer_id IN (SELECT id FROM shop_customers)
), lines AS (
  SELECT * FROM shop_order_lines WHERE order_id IN (SELECT id FROM headers) AND product_id IN (SELECT id FROM products)
)
SELECT 'category_sales' AS section, c.id, c.name AS label, coalesce(sum(l.quantity), 0)::BIGINT AS figure,
       coalesce(sum(l.quantity * l.unit_price), 0) AS revenue
FROM shop_categories c LEFT JOIN products p ON p.category_id = c.id LEFT JOIN lines l ON l.product_id = p.id
GROUP BY c.id, c.name
UNION ALL (
  SELECT 'best_products', p.id, p.name, coalesce(sum(l.quantity), 0)::BIGINT AS figure, NULL
  FROM products p JOIN lines l ON l.product_id = p.id
  GROUP BY p.id, p.name ORDER BY figure DESC, p.id LIMIT 10
) UNION ALL (
  SELECT 'top_customers', c.id, c.last_name, count(*) AS figure, NULL
  FROM shop_customers c JOIN headers o ON o.customer_id = c.id
  GROUP BY c.id, c.last_name ORDER BY figure DESC, c.id LIMIT 10
)
UNION ALL SELECT 'monthly_orders', NULL, strftime(ordered_at, '%Y-%m'), count(*), NULL FROM headers GROUP BY 3
UNION ALL SELECT 'loaded', NULL, 'shop_customers', count(*), NULL FROM shop_customers
UNION ALL SELECT 'loaded', NULL, 'shop_categories', count(*), NULL FROM shop_categories
UNION ALL SELECT 'loaded', NULL, 'shop_sellers', count(*), NULL FROM shop_sellers
UNION ALL SELECT 'loaded', NULL, 'shop_products', count(*), NULL FROM products
UNION ALL SELECT 'loaded', NULL, 'shop_orders', count(*), NULL FROM headers
UNION ALL SELECT 'loaded', NULL, 'shop_order_lines', count(*), NULL FROM lines
