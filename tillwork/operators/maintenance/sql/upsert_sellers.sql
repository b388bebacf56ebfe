WITH winners AS (
  SELECT * FROM catalog_feed WHERE op = 'upsert_seller'
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY seq DESC) = 1
)
SELECT s.*, 'kept' AS outcome FROM shop_sellers s ANTI JOIN winners w ON w.seller_id = s.id
UNION ALL BY NAME
SELECT seller_id AS id, name, address, if(seller_id IN (SELECT id FROM shop_sellers), 'updated', 'inserted') AS outcome
FROM winners
WHERE seller_id IS NOT NULL
UNION ALL BY NAME
SELECT 'null_key' AS outcome FROM winners WHERE seller_id IS NULL
