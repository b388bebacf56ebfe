SELECT l.logged_at::DATE AS sales_date, p.category_id, c.name AS category_name, count(*) AS line_count,
       coalesce(sum(l.quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(l.quantity * coalesce(l.unit_price, p.price)), 0) AS revenue
FROM (SELECT DISTINCT * FROM line_feed WHERE op = 'place') l
JOIN shop_products p ON p.id = l.product_id
JOIN shop_categories c ON c.id = p.category_id
GROUP BY ALL
