WITH recent AS (
  SELECT l.* FROM shop_order_lines l JOIN shop_orders o ON o.id = l.order_id
  WHERE o.ordered_at::DATE BETWEEN DATE '2025-10-03' AND DATE '2025-12-31'
), products AS (
  SELECT p.id AS product_id, greatest(coalesce(p.stock, 0), 0) AS on_hand,
         coalesce(sum(r.quantity), 0)::BIGINT AS units_90d
  FROM shop_products p LEFT JOIN recent r ON r.product_id = p.id
  GROUP BY ALL
)
SELECT *, CASE WHEN units_90d > 0 THEN on_hand::DOUBLE * 90 / units_90d END AS days_of_cover,
       greatest(ceil(units_90d / 3)::BIGINT - on_hand, 0) AS reorder_units
FROM products
