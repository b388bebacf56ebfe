WITH buyers AS (
  SELECT o.customer_id, (DATE '2026-01-01' - max(o.ordered_at)::DATE)::INT AS recency_days, count(*) AS order_count,
         coalesce(sum(o.total_amount), 0) AS total_amount
  FROM shop_orders o JOIN shop_customers c ON c.id = o.customer_id
  WHERE o.ordered_at < TIMESTAMP '2026-01-01'
  GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INT AS money_score
FROM buyers
