WITH prices AS (
  SELECT id AS product_id, price, NULL::TIMESTAMP AS valid_from FROM shop_products
  UNION ALL
  SELECT product_id, arg_max(price, seq), logged_at
  FROM catalog_feed
  WHERE op IN ('set_price', 'upsert_product') AND price IS NOT NULL AND product_id IN (SELECT id FROM shop_products)
  GROUP BY ALL
), starts AS (
  SELECT * FROM prices
  QUALIFY valid_from IS NULL
       OR price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, (row_number() OVER history)::INT AS period_number, price, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
