SELECT o.id AS order_id, l.id AS line_id, l.product_id, p.name AS product_name, l.quantity, l.unit_price,
       l.quantity * l.unit_price::DECIMAL(38, 2) AS amount
FROM shop_orders o
LEFT JOIN shop_order_lines l ON l.order_id = o.id
LEFT JOIN shop_products p ON p.id = l.product_id
