WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(ordered_at)), max(ordered_at), INTERVAL 1 MONTH))::DATE
         AS order_month
  FROM shop_orders
), sales AS (
  SELECT p.category_id, date_trunc('month', o.ordered_at)::DATE AS order_month, sum(l.quantity * l.unit_price) AS amount
  FROM shop_order_lines l JOIN shop_orders o ON o.id = l.order_id JOIN shop_products p ON p.id = l.product_id
  GROUP BY ALL
), grid AS (
  SELECT c.id AS category_id, m.order_month, coalesce(s.amount, 0) AS revenue
  FROM shop_categories c
  JOIN months m ON true
  LEFT JOIN sales s ON s.category_id = c.id AND s.order_month = m.order_month
)
SELECT g.*,
       sum(g.revenue) OVER (PARTITION BY g.category_id, year(g.order_month) ORDER BY g.order_month) AS year_to_date,
       CASE WHEN m.revenue > 0 THEN (g.revenue - m.revenue)::DOUBLE / m.revenue END AS month_growth,
       CASE WHEN y.revenue > 0 THEN (g.revenue - y.revenue)::DOUBLE / y.revenue END AS year_growth
FROM grid g
LEFT JOIN grid m ON m.category_id = g.category_id AND m.order_month = g.order_month - INTERVAL 1 MONTH
LEFT JOIN grid y ON y.category_id = g.category_id AND y.order_month = g.order_month - INTERVAL 12 MONTH
