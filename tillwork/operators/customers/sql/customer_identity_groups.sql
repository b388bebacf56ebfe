WITH RECURSIVE emails AS (
  SELECT id, email FROM shop_customers
  UNION
  SELECT customer_id, email FROM customer_feed WHERE op = 'upsert' AND customer_id IN (SELECT id FROM shop_customers)
), addresses AS (
  SELECT DISTINCT id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
  FROM emails
  WHERE contains(email, '@')
), personal AS (
  SELECT * FROM addresses QUALIFY count(*) OVER (PARTITION BY address) <= 20
), links AS (
  SELECT DISTINCT a.id, b.id AS other FROM personal a JOIN personal b USING (address)
), reached AS (
  SELECT id AS customer_id, id FROM shop_customers
  UNION
  SELECT customer_id, other FROM reached JOIN links USING (id)
)
SELECT customer_id, min(id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
