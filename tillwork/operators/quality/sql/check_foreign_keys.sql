SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, id, customer_id AS missing_id
FROM shop_orders c ANTI JOIN shop_customers p ON p.id = c.customer_id
UNION ALL
SELECT 'shop_order_lines', 'order_id', id, order_id FROM shop_order_lines c ANTI JOIN shop_orders p ON p.id = c.order_id
UNION ALL
SELECT 'shop_order_lines', 'product_id', id, product_id
FROM shop_order_lines c ANTI JOIN shop_products p ON p.id = c.product_id
UNION ALL
SELECT 'shop_products', 'category_id', id, category_id
FROM shop_products c ANTI JOIN shop_categories p ON p.id = c.category_id
UNION ALL
SELECT 'shop_products', 'seller_id', id, seller_id FROM shop_products c ANTI JOIN shop_sellers p ON p.id = c.seller_id
