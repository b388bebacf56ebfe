SELECT s.id AS seller_id, s.name AS seller_name, p.id AS product_id, p.name AS product_name
FROM shop_sellers s LEFT JOIN shop_products p ON p.seller_id = s.id
