WITH sums AS (SELECT order_id AS id, sum(quantity * unit_price) AS amount FROM shop_order_lines GROUP BY order_id)
SELECT id, o.customer_id, o.ordered_at, coalesce(amount, 0)::DECIMAL(18, 2) AS total_amount, o.payment_type,
       o.total_amount IS DISTINCT FROM coalesce(amount, 0) AS changed
FROM shop_orders o LEFT JOIN sums USING (id)
