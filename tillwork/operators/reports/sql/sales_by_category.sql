SELECT c.id AS category_id, c.name AS category_name, coalesce(sum(l.quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(l.quantity * l.unit_price), 0) AS revenue
FROM shop_categories c
LEFT JOIN shop_products p ON p.category_id = c.id
LEFT JOIN shop_order_lines l ON l.product_id = p.id
GROUP BY ALL
