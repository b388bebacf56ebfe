WITH spend AS (
  SELECT c.id AS customer_id, c.first_name, c.last_name, coalesce(sum(o.total_amount), 0) AS total_amount
  FROM shop_customers c JOIN shop_orders o ON o.customer_id = c.id
  GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY total_amount DESC, customer_id)::INT AS place FROM spend QUALIFY place <= 10
