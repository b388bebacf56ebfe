WITH categories AS (
  SELECT id, name
  FROM (
    SELECT id, name, NULL AS seq FROM shop_categories
    UNION ALL
    SELECT category_id, name, seq FROM catalog_feed WHERE op = 'upsert_category' AND category_id IS NOT NULL
  )
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1
), sellers AS (
  SELECT id, name
  FROM (
    SELECT id, name, NULL AS seq FROM shop_sellers
    UNION ALL
    SELECT seller_id, name, seq FROM catalog_feed WHERE op = 'upsert_seller' AND seller_id IS NOT NULL
  )
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1
), edits AS (
  SELECT NULL AS seq, 'upsert_product' AS op, * FROM shop_products
  UNION ALL
  SELECT seq, op, product_id, name, price, stock, category_id, seller_id
  FROM catalog_feed f
  WHERE product_id IS NOT NULL AND CASE op
    WHEN 'upsert_product' THEN category_id IN (SELECT id FROM categories) AND seller_id IN (SELECT id FROM sellers)
    WHEN 'set_price' THEN true
    WHEN 'set_category' THEN category_id IN (SELECT id FROM categories)
    WHEN 'set_seller' THEN seller_id IN (SELECT id FROM sellers)
    WHEN 'delete_product' THEN NOT EXISTS (FROM shop_order_lines l WHERE l.product_id = f.product_id)
  END
), products AS (
  -- An upsert sets every column, so edits from a time when the product did not exist never show.
  SELECT id,
         last(name ORDER BY seq NULLS FIRST) FILTER (op = 'upsert_product') AS name,
         last(price ORDER BY seq NULLS FIRST) FILTER (op IN ('upsert_product', 'set_price')) AS price,
         last(stock ORDER BY seq NULLS FIRST) FILTER (op = 'upsert_product') AS stock,
         last(category_id ORDER BY seq NULLS FIRST) FILTER (op IN ('upsert_product', 'set_category')) AS category_id,
         last(seller_id ORDER BY seq NULLS FIRST) FILTER (op IN ('upsert_product', 'set_seller')) AS seller_id
  FROM edits
  GROUP BY id
  HAVING last(op ORDER BY seq NULLS FIRST) FILTER (op IN ('upsert_product', 'delete_product')) = 'upsert_product'
)
SELECT p.*, c.name AS category_name, s.name AS seller_name
FROM products p LEFT JOIN categories c ON c.id = p.category_id LEFT JOIN sellers s ON s.id = p.seller_id
