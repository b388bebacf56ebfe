SELECT *, date_trunc('month', ordered_at)::DATE AS order_month
FROM shop_orders
WHERE ordered_at >= TIMESTAMP '2025-01-15' AND ordered_at < TIMESTAMP '2025-04-15'
