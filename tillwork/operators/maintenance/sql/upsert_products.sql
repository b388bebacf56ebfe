WITH winners AS (
  SELECT * FROM catalog_feed WHERE op = 'upsert_product'
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1
), accepted AS (
  SELECT product_id AS id, name, price, stock, category_id, seller_id
  FROM winners
  WHERE product_id IS NOT NULL
    AND category_id IN (SELECT id FROM shop_categories)
    AND seller_id IN (SELECT id FROM shop_sellers)
)
SELECT p.*, 'kept' AS outcome FROM shop_products p ANTI JOIN winners w ON w.product_id = p.id
UNION ALL
SELECT *, if(id IN (SELECT id FROM shop_products), 'updated', 'inserted') FROM accepted
UNION ALL
SELECT w.product_id, p.* EXCLUDE (id), if(w.product_id IS NULL, 'null_key', 'missing_parent')
FROM winners w ANTI JOIN accepted a ON a.id = w.product_id LEFT JOIN shop_products p ON p.id = w.product_id
