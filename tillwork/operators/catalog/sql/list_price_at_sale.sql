WITH lines AS (
  SELECT DISTINCT * FROM line_feed WHERE op = 'place'
), changes AS (
  SELECT product_id, logged_at, arg_max(price, seq) AS price
  FROM catalog_feed
  WHERE op IN ('set_price', 'upsert_product') AND price IS NOT NULL
  GROUP BY ALL
)
SELECT l.seq, l.product_id, l.logged_at, l.unit_price, coalesce(c.price, p.price) AS list_price,
       (list_price - l.unit_price)::DECIMAL(38, 2) * l.quantity AS discount
FROM lines l
ASOF LEFT JOIN changes c ON c.product_id = l.product_id AND c.logged_at <= l.logged_at
LEFT JOIN shop_products p ON p.id = l.product_id
