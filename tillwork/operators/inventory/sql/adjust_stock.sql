WITH net AS (
  SELECT product_id, coalesce(sum(delta), 0)::BIGINT AS delta FROM (SELECT DISTINCT * FROM stock_movements) GROUP BY ALL
), decided AS (
  SELECT coalesce(p.id, n.product_id) AS id, p.stock AS old_stock, coalesce(n.delta, 0) AS net_delta,
         CASE WHEN p.id IS NULL AND n.product_id IS NULL THEN 'null_key'
              WHEN p.id IS NULL THEN 'unknown_id'
              WHEN n.delta IS NULL THEN 'kept'
              WHEN coalesce(p.stock, 0) + n.delta < 0 THEN 'negative_stock'
              ELSE 'adjusted' END AS outcome
  FROM shop_products p FULL JOIN net n ON n.product_id = p.id
)
SELECT id, old_stock, net_delta,
       if(outcome = 'adjusted', coalesce(old_stock, 0) + net_delta, old_stock) AS stock, outcome
FROM decided
