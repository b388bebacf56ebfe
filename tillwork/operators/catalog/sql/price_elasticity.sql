WITH centred AS (
  SELECT p.category_id, l.product_id,
         ln(l.unit_price) - avg(ln(l.unit_price)) OVER product AS x,
         ln(l.quantity) - avg(ln(l.quantity)) OVER product AS y,
         l.unit_price <> min(l.unit_price) OVER product AS varies
  FROM shop_order_lines l JOIN shop_products p ON p.id = l.product_id JOIN shop_categories c ON c.id = p.category_id
  WHERE l.quantity > 0 AND l.unit_price > 0
  WINDOW product AS (PARTITION BY l.product_id)
)
SELECT category_id, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY ALL
