WITH items AS (
  SELECT DISTINCT order_id, product_id FROM shop_order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count,
       count(*) / a.baskets AS confidence_a, count(*) / b.baskets AS confidence_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / a.baskets / b.baskets AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
