WITH personal AS (
  SELECT id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address,
         translate(strip_accents(COLUMNS('_name')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZı', 'abcdefghijklmnopqrstuvwxyzi')
  FROM shop_customers
  WHERE contains(email, '@')
    AND split_part(address, '@', 1) NOT IN ('yok', 'bilinmiyor', 'none', 'noemail', 'noreply', 'no-reply', 'unknown', 'test')
), named AS (
  SELECT id, address, nullif(regexp_replace(trim(first_name, ' '), ' +', ' ', 'g'), '') AS first_key,
         nullif(regexp_replace(trim(last_name, ' '), ' +', ' ', 'g'), '') AS last_key
  FROM personal
)
SELECT later.id AS customer_id, min(earlier.id) AS merged_into,
       (SELECT count(*) FROM shop_orders o WHERE o.customer_id = later.id) AS moved_orders
FROM named later JOIN named earlier USING (address, first_key, last_key)
WHERE earlier.id < later.id
GROUP BY later.id
