WITH corrections AS (
  SELECT order_id AS id, arg_max(ordered_at, seq) AS moved_to
  FROM order_feed
  WHERE op = 'update' AND ordered_at IS NOT NULL
  GROUP BY order_id
), changed AS (
  SELECT o.*, coalesce(moved_to, o.ordered_at) AS new_time,
         EXISTS (FROM order_feed f WHERE f.op = 'delete' AND f.order_id = o.id) AS cancelled
  FROM shop_orders o LEFT JOIN corrections USING (id)
), positions AS (
  SELECT ordered_at, NULL AS id, NULL AS amount, cancelled OR new_time IS DISTINCT FROM ordered_at AS moved FROM changed
  UNION ALL
  SELECT new_time, id, total_amount, new_time IS DISTINCT FROM ordered_at FROM changed WHERE NOT cancelled
)
SELECT date_trunc('month', ordered_at)::DATE AS order_month, count(id) AS order_count,
       coalesce(sum(amount), 0) AS total_amount, bool_or(moved) AS affected
FROM positions
GROUP BY ALL
