SELECT c.id AS customer_id, c.first_name, c.last_name, count(*) AS order_count,
       row_number() OVER (ORDER BY order_count DESC, c.id)::INT AS place
FROM shop_customers c JOIN shop_orders o ON o.customer_id = c.id
GROUP BY c.id, c.first_name, c.last_name
QUALIFY place <= 10
