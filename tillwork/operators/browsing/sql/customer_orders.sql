SELECT c.id AS customer_id, c.first_name, c.last_name, o.id AS order_id, o.ordered_at, o.total_amount, o.payment_type
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.id
