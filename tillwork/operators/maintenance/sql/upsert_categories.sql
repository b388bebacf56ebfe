WITH winners AS (
  SELECT * FROM catalog_feed WHERE op = 'upsert_category'
  QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY seq DESC) = 1
)
SELECT c.*, 'kept' AS outcome FROM shop_categories c ANTI JOIN winners w ON w.category_id = c.id
UNION ALL BY NAME
SELECT category_id AS id, name, if(category_id IN (SELECT id FROM shop_categories), 'updated', 'inserted') AS outcome
FROM winners
WHERE category_id IS NOT NULL
UNION ALL BY NAME
SELECT 'null_key' AS outcome FROM winners WHERE category_id IS NULL
