WITH RECURSIVE requests AS (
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
), gone AS (
  SELECT table_name, id, true AS requested FROM requests JOIN stored_rows USING (table_name, id)
  UNION
  SELECT l.table_name, l.id, false FROM gone g JOIN links l ON l.parent_table = g.table_name AND l.parent_id = g.id
), lines AS (
  SELECT *, id IN (SELECT id FROM gone WHERE table_name = 'shop_order_lines') AS lost FROM shop_order_lines
)
SELECT table_name, id, if(bool_or(requested), 'requested', 'cascaded') AS effect, NULL::DECIMAL(18, 2) AS total_amount
FROM gone
GROUP BY table_name, id
UNION ALL
SELECT 'shop_orders', o.id, 'retotalled', coalesce(sum(quantity * unit_price) FILTER (NOT lost), 0)::DECIMAL(18, 2)
FROM shop_orders o JOIN lines l ON l.order_id = o.id
WHERE o.id NOT IN (SELECT id FROM gone WHERE table_name = 'shop_orders')
GROUP BY o.id
HAVING bool_or(lost)
