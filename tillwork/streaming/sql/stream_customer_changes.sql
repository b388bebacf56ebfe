WITH winners AS (
  SELECT * FROM customer_feed f
  WHERE customer_id IS NOT NULL
    AND (op = 'upsert' OR op = 'delete' AND NOT EXISTS (FROM shop_orders o WHERE o.customer_id = f.customer_id))
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1
)
SELECT c.*, NULL::BIGINT AS last_seq FROM shop_customers c ANTI JOIN winners w ON w.customer_id = c.id
UNION ALL
SELECT w.customer_id, w.first_name, w.last_name, w.email, w.city, coalesce(c.registered_at, w.registered_at), w.seq
FROM winners w LEFT JOIN shop_customers c ON c.id = w.customer_id
WHERE w.op = 'upsert'
