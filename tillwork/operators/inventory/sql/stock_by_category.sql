SELECT c.id AS category_id, c.name AS category_name, coalesce(sum(p.stock), 0)::BIGINT AS units_in_stock,
       coalesce(sum(p.stock * p.price), 0) AS stock_value
FROM shop_categories c LEFT JOIN shop_products p ON p.category_id = c.id
GROUP BY ALL
