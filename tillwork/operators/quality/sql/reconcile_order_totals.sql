WITH totals AS (
  SELECT o.id AS order_id, o.total_amount AS stored, coalesce(sum(l.quantity * l.unit_price), 0) AS computed
  FROM shop_orders o LEFT JOIN shop_order_lines l ON l.order_id = o.id
  GROUP BY ALL
)
SELECT *, stored - computed AS difference FROM totals WHERE stored IS DISTINCT FROM computed
