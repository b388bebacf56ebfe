WITH requests AS (
  SELECT 'shop_customers' AS table_name, customer_id AS id FROM customer_feed WHERE op = 'delete'
  UNION SELECT 'shop_categories', category_id FROM catalog_feed WHERE op = 'delete_category'
  UNION SELECT 'shop_sellers', seller_id FROM catalog_feed WHERE op = 'delete_seller'
  UNION SELECT 'shop_products', product_id FROM catalog_feed WHERE op = 'delete_product'
  UNION SELECT 'shop_orders', order_id FROM order_feed WHERE op = 'delete'
  UNION SELECT 'shop_order_lines', line_id FROM line_feed WHERE op = 'delete'
), stored_rows AS (
  SELECT 'shop_customers' AS table_name, id FROM shop_customers
  UNION ALL SELECT 'shop_categories', id FROM shop_categories
  UNION ALL SELECT 'shop_sellers', id FROM shop_sellers
  UNION ALL SELECT 'shop_products', id FROM shop_products
  UNION ALL SELECT 'shop_orders', id FROM shop_orders
  UNION ALL SELECT 'shop_order_lines', id FROM shop_order_lines
), links AS (
  SELECT 'shop_orders' AS table_name, id, 'shop_customers' AS parent_table, customer_id AS parent_id FROM shop_orders
  UNION ALL SELECT 'shop_products', id, 'shop_categories', category_id FROM shop_products
  UNION ALL SELECT 'shop_products', id, 'shop_sellers', seller_id FROM shop_products
  UNION ALL SELECT 'shop_order_lines', id, 'shop_orders', order_id FROM shop_order_lines
  UNION ALL SELECT 'shop_order_lines', id, 'shop_products', product_id FROM shop_order_lines
), counted AS (
  SELECT s.table_name, s.id, count(l.id) AS child_count
  FROM stored_rows s LEFT JOIN links l ON l.parent_table = s.table_name AND l.parent_id = s.id
  GROUP BY ALL
)
SELECT table_name, id, coalesce(c.child_count, 0) AS child_count,
       CASE WHEN id IS NULL THEN 'null_key'
            WHEN c.child_count IS NULL THEN 'unknown_id'
            WHEN c.child_count > 0 THEN 'has_children'
            ELSE 'deleted' END AS outcome
FROM requests LEFT JOIN counted c USING (table_name, id)
