SELECT date_trunc('month', registered_at)::DATE AS registration_month, count(*) AS customer_count
FROM shop_customers
GROUP BY ALL
