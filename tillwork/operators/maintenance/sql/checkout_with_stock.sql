WITH lines AS (
  SELECT *, count(*) OVER (PARTITION BY line_id) AS uses FROM (SELECT DISTINCT * FROM line_feed WHERE op = 'place')
), faulty AS (
  SELECT order_id
  FROM lines l
  WHERE line_id IS NULL OR uses > 1 OR line_id IN (SELECT id FROM shop_order_lines)
     OR NOT EXISTS (FROM shop_products p WHERE p.id = l.product_id)
), known AS (
  SELECT id FROM shop_customers UNION SELECT customer_id FROM customer_feed WHERE op = 'upsert'
), placed AS (
  SELECT order_id
  FROM order_feed h ANTI JOIN shop_orders o ON o.id = h.order_id ANTI JOIN faulty USING (order_id)
  WHERE op = 'place'
  GROUP BY order_id
  HAVING count(DISTINCT seq) = 1 AND max(customer_id) IN (SELECT id FROM known)
), ordered AS (
  SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units FROM lines JOIN placed USING (order_id) GROUP BY ALL
)
SELECT p.id AS product_id, coalesce(units, 0) AS units_ordered,
       if(coalesce(p.stock, 0) >= units, coalesce(p.stock, 0) - units, p.stock) AS stock,
       CASE WHEN units IS NULL THEN 'kept'
            WHEN coalesce(p.stock, 0) < units THEN 'negative_stock'
            ELSE 'adjusted' END AS outcome
FROM shop_products p LEFT JOIN ordered o ON o.product_id = p.id
