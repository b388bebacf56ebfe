WITH headers AS (
  SELECT DISTINCT * FROM order_feed WHERE op = 'place'
), lines AS (
  SELECT l.*, p.id IS NOT NULL AS listed, l.quantity * coalesce(l.unit_price, p.price) AS amount,
         count(*) OVER (PARTITION BY l.line_id) > 1 OR l.line_id IN (SELECT id FROM shop_order_lines) AS taken
  FROM (SELECT DISTINCT * FROM line_feed WHERE op = 'place') l LEFT JOIN shop_products p ON p.id = l.product_id
), decided AS (
  SELECT order_id, CASE
    WHEN order_id IS NULL OR order_id IN (SELECT order_id FROM lines WHERE line_id IS NULL) THEN 'null_key'
    WHEN order_id IN (SELECT order_id FROM headers GROUP BY order_id HAVING count(*) > 1)
      OR order_id IN (SELECT id FROM shop_orders)
      OR order_id IN (SELECT order_id FROM lines WHERE taken) THEN 'duplicate_key'
    WHEN order_id IN (SELECT order_id FROM lines WHERE NOT listed) THEN 'missing_parent'
    WHEN order_id IN (SELECT order_id FROM headers JOIN shop_customers c ON c.id = customer_id) THEN 'placed'
    ELSE 'missing_parent' END AS outcome
  FROM (SELECT order_id FROM headers UNION SELECT order_id FROM lines)
)
SELECT order_id, outcome, h.customer_id, h.ordered_at, h.payment_type, count(l.seq) AS line_count,
       coalesce(sum(l.amount), 0)::DECIMAL(18, 2) AS total_amount
FROM decided JOIN headers h USING (order_id) LEFT JOIN lines l USING (order_id)
WHERE outcome = 'placed'
GROUP BY ALL
UNION ALL BY NAME
SELECT * FROM decided WHERE outcome <> 'placed'
