SELECT *, concat_ws(' ', first_name, last_name) AS full_name
FROM shop_customers
WHERE city = 'İzgelkent' AND registered_at >= TIMESTAMP '2024-01-01' AND registered_at < TIMESTAMP '2025-01-01'
