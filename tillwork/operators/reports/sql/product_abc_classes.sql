WITH products AS (
  SELECT p.id AS product_id, coalesce(sum(l.quantity * l.unit_price), 0) AS revenue
  FROM shop_products p LEFT JOIN shop_order_lines l ON l.product_id = p.id
  GROUP BY ALL
), ranked AS (
  SELECT product_id, row_number() OVER best AS place, sum(revenue) OVER best AS running_revenue,
         sum(revenue) OVER () AS total
  FROM products
  WHERE revenue > 0
  WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, place, running_revenue,
       CASE WHEN (running_revenue - revenue) * 100 < total * 80 THEN 'A'
            WHEN (running_revenue - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM products LEFT JOIN ranked USING (product_id)
