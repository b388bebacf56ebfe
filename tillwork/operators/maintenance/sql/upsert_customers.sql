WITH winners AS (
  SELECT * FROM customer_feed WHERE op = 'upsert'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1
)
SELECT c.*, 'kept' AS outcome FROM shop_customers c ANTI JOIN winners w ON w.customer_id = c.id
UNION ALL BY NAME
SELECT w.customer_id AS id, w.first_name, w.last_name, w.email, w.city,
       coalesce(c.registered_at, w.registered_at) AS registered_at, if(c.id IS NULL, 'inserted', 'updated') AS outcome
FROM winners w LEFT JOIN shop_customers c ON c.id = w.customer_id
WHERE w.customer_id IS NOT NULL
UNION ALL BY NAME
SELECT 'null_key' AS outcome FROM winners WHERE customer_id IS NULL
