SELECT l.id AS line_id, l.order_id, l.product_id, l.quantity, l.unit_price,
       l.quantity * l.unit_price::DECIMAL(38, 2) AS amount,
       o.ordered_at, date_trunc('month', o.ordered_at)::DATE AS order_month, o.payment_type, o.customer_id, u.city,
       p.name AS product_name, p.category_id, c.name AS category_name, p.seller_id, s.name AS seller_name
FROM shop_order_lines l
LEFT JOIN shop_orders o ON o.id = l.order_id
LEFT JOIN shop_customers u ON u.id = o.customer_id
LEFT JOIN shop_products p ON p.id = l.product_id
LEFT JOIN shop_categories c ON c.id = p.category_id
LEFT JOIN shop_sellers s ON s.id = p.seller_id
