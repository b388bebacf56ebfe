SELECT p.id AS product_id, p.name AS product_name, coalesce(sum(l.quantity), 0)::BIGINT AS units_sold,
       row_number() OVER (ORDER BY units_sold DESC, p.id)::INT AS place
FROM shop_products p JOIN shop_order_lines l ON l.product_id = p.id
GROUP BY p.id, p.name
QUALIFY place <= 10
