WITH lookups AS (
    SELECT 'order' AS kind, seq, order_id AS id FROM order_feed WHERE op IN ('update', 'delete')
    UNION SELECT 'customer', seq, customer_id FROM customer_feed WHERE op = 'delete'
    UNION SELECT 'product', seq, product_id FROM catalog_feed WHERE op = 'delete_product'
), found AS (
    SELECT unnest(['order', 'customer', 'product']) AS kind, unnest([o.id, customer_id, product_id]) AS id,
        o.id AS order_id, l.id AS line_id, quantity * unit_price::DECIMAL(28, 2) AS amount, ordered_at
    FROM shop_orders o LEFT JOIN shop_order_lines l ON l.order_id = o.id
)
SELECT kind, seq, id, count(DISTINCT order_id) AS order_count, count(line_id) AS line_count,
    coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount, max(ordered_at) AS last_ordered_at
FROM lookups LEFT JOIN found USING (kind, id)
GROUP BY kind, seq, id
