WITH sales AS (
  SELECT date_trunc('month', o.ordered_at)::DATE AS order_month, p.category_id, o.payment_type, l.*
  FROM shop_order_lines l JOIN shop_orders o ON o.id = l.order_id JOIN shop_products p ON p.id = l.product_id
)
SELECT grouping(order_month) = 1 AS all_months, grouping(category_id) = 1 AS all_categories,
       grouping(payment_type) = 1 AS all_payments, order_month, category_id, payment_type,
       count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(quantity * unit_price), 0) AS revenue
FROM sales
GROUP BY CUBE (order_month, category_id, payment_type)
HAVING count(*) > 0
