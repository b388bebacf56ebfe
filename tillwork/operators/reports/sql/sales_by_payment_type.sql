SELECT payment_type, count(*) AS order_count, coalesce(sum(total_amount), 0) AS total_amount
FROM shop_orders
GROUP BY ALL
