SELECT c.id AS category_id, c.name AS category_name, p.id AS product_id, p.name AS product_name
FROM shop_categories c LEFT JOIN shop_products p ON p.category_id = c.id
