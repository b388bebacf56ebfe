SELECT c.city, count(DISTINCT c.id) AS buyer_count, count(*) AS order_count,
       coalesce(sum(o.total_amount), 0) AS total_amount
FROM shop_orders o JOIN shop_customers c ON c.id = o.customer_id
GROUP BY ALL
