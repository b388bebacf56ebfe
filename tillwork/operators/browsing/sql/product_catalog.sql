SELECT p.id AS product_id, p.name AS product_name, p.price, p.stock, c.name AS category_name, s.name AS seller_name
FROM shop_products p
LEFT JOIN shop_categories c ON c.id = p.category_id
LEFT JOIN shop_sellers s ON s.id = p.seller_id
