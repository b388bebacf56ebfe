WITH levels AS (
  SELECT p.id AS product_id, (coalesce(p.stock, 0) + coalesce(sum(m.delta), 0))::BIGINT AS stock,
         count(m.seq) AS movement_count, max(m.moved_at) AS last_moved_at
  FROM shop_products p
  LEFT JOIN (SELECT DISTINCT * FROM stock_movements WHERE delta IS NOT NULL) m ON m.product_id = p.id
  GROUP BY p.id, p.stock
)
SELECT *, stock <= 5 AS low_stock FROM levels
