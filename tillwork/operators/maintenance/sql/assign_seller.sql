WITH winners AS (
  SELECT * FROM catalog_feed WHERE op = 'set_seller'
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1
)
SELECT p.id, p.seller_id AS old_seller_id, coalesce(parent.id, p.seller_id) AS seller_id,
       CASE WHEN w.seq IS NULL THEN 'kept' WHEN parent.id IS NULL THEN 'missing_parent' ELSE 'updated' END AS outcome
FROM shop_products p
LEFT JOIN winners w ON w.product_id = p.id
LEFT JOIN shop_sellers parent ON parent.id = w.seller_id
UNION ALL BY NAME
SELECT product_id AS id, if(product_id IS NULL, 'null_key', 'unknown_id') AS outcome
FROM winners w ANTI JOIN shop_products p ON p.id = w.product_id
