WITH steps AS (
  SELECT id AS product_id, NULL::TIMESTAMP AS moved_at, coalesce(stock, 0) AS delta FROM shop_products
  UNION ALL
  SELECT product_id, moved_at, sum(delta)
  FROM (SELECT DISTINCT * FROM stock_movements)
  WHERE moved_at IS NOT NULL AND delta IS NOT NULL AND product_id IN (SELECT id FROM shop_products)
  GROUP BY ALL
), balances AS (
  SELECT *, sum(delta) OVER replay AS balance, lead(moved_at) OVER replay AS next_at
  FROM steps
  WINDOW replay AS (PARTITION BY product_id ORDER BY moved_at NULLS FIRST)
), stretches AS (
  SELECT *, count(*) FILTER (balance > 0) OVER (PARTITION BY product_id ORDER BY moved_at NULLS FIRST) AS stretch
  FROM balances
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY stretch)::INT AS period_number,
       first(moved_at ORDER BY moved_at NULLS FIRST) AS out_from,
       last(next_at ORDER BY moved_at NULLS FIRST) AS out_until, min(balance)::BIGINT AS lowest_balance
FROM stretches
WHERE balance <= 0
GROUP BY product_id, stretch
