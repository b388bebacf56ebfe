SELECT o.id AS order_id, o.customer_id, count(l.id) AS line_count, coalesce(sum(l.quantity * l.unit_price), 0) AS amount
FROM shop_orders o LEFT JOIN shop_order_lines l ON l.order_id = o.id
GROUP BY ALL
