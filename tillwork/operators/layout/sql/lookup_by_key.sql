WITH edits AS (
  SELECT DISTINCT seq, email
  FROM customer_feed
  WHERE op = 'upsert' AND email IS NOT NULL AND customer_id IN (SELECT id FROM shop_customers)
)
SELECT * FROM shop_customers WHERE email IN (SELECT email FROM edits ORDER BY seq DESC LIMIT 25)
