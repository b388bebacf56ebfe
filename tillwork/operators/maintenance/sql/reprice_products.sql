SELECT p.id, p.price AS old_price,
       if(c.id IS NULL, p.price, round(p.price::DECIMAL(30, 2) * 1.10, 2))::DECIMAL(18, 2) AS price,
       c.id IS NOT NULL AS repriced
FROM shop_products p LEFT JOIN shop_categories c ON c.id = p.category_id AND c.name = 'Elektronik'
