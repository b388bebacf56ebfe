SELECT DISTINCT seq, order_id, customer_id, ordered_at, payment_type,
       CASE WHEN order_id IS NULL THEN 'null_key'
            WHEN order_id IN (SELECT id FROM shop_orders) THEN 'duplicate_key'
            WHEN customer_id IN (SELECT id FROM shop_customers) THEN 'accepted'
            ELSE 'missing_parent' END AS outcome,
       coalesce(logged_at > ordered_at + INTERVAL 1 HOUR, false) AS late
FROM order_feed
WHERE op = 'place'
