SELECT l.product_id, l.id AS line_id, l.order_id, o.customer_id, o.ordered_at, l.quantity, l.unit_price
FROM shop_sellers s
JOIN shop_products p ON p.seller_id = s.id
JOIN shop_order_lines l ON l.product_id = p.id
JOIN shop_orders o ON o.id = l.order_id
WHERE s.name = 'Merkez Depo'
