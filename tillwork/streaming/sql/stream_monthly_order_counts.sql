WITH known AS (
  SELECT id, ordered_at FROM shop_orders
  UNION ALL
  SELECT order_id, first(ordered_at ORDER BY seq)
  FROM order_feed f ANTI JOIN shop_orders o ON o.id = f.order_id
  WHERE op = 'place' AND order_id IS NOT NULL
  GROUP BY order_id
)
SELECT date_trunc('month', k.ordered_at)::DATE AS order_month, count(*) AS order_count
FROM known k
WHERE NOT EXISTS (FROM order_feed f WHERE f.op = 'delete' AND f.order_id = k.id)
GROUP BY ALL
