WITH sales AS (
  SELECT p.seller_id, o.customer_id, l.*
  FROM shop_order_lines l JOIN shop_orders o ON o.id = l.order_id JOIN shop_products p ON p.id = l.product_id
), buyers AS (
  SELECT seller_id, customer_id, count(DISTINCT order_id) AS orders
  FROM sales
  WHERE customer_id IS NOT NULL
  GROUP BY ALL
), units AS (
  SELECT seller_id, product_id, coalesce(sum(quantity), 0) AS units FROM sales GROUP BY ALL
)
SELECT s.id AS seller_id,
       (SELECT count(*) FROM shop_products p WHERE p.seller_id = s.id) AS product_count,
       (SELECT count(*) FROM shop_products p WHERE p.seller_id = s.id AND p.stock <= 0) AS sold_out_count,
       (SELECT count(DISTINCT order_id) FROM sales WHERE sales.seller_id = s.id) AS order_count,
       (SELECT count(*) FROM buyers b WHERE b.seller_id = s.id) AS buyer_count,
       (SELECT count(*) FROM buyers b WHERE b.seller_id = s.id AND b.orders >= 2) AS repeat_buyer_count,
       (SELECT coalesce(sum(quantity * unit_price), 0) FROM sales WHERE sales.seller_id = s.id) AS revenue,
       (SELECT first(product_id ORDER BY u.units DESC, product_id) FROM units u WHERE u.seller_id = s.id)
       AS best_product_id
FROM shop_sellers s
