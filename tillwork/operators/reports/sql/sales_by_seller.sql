SELECT s.id AS seller_id, s.name AS seller_name, coalesce(sum(l.quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(l.quantity * l.unit_price), 0) AS revenue
FROM shop_sellers s
LEFT JOIN shop_products p ON p.seller_id = s.id
LEFT JOIN shop_order_lines l ON l.product_id = p.id
GROUP BY ALL
