WITH headers AS (
  SELECT DISTINCT * FROM order_feed WHERE op = 'place'
), lines AS (
  SELECT DISTINCT * FROM line_feed WHERE op = 'place'
)
SELECT h.seq AS header_seq, l.seq AS line_seq,
       CASE WHEN l.seq IS NULL THEN 'header_only' WHEN h.seq IS NULL THEN 'line_only' ELSE 'matched' END AS status,
       coalesce(h.order_id, l.order_id) AS order_id, h.customer_id, l.product_id, l.quantity
FROM headers h
FULL JOIN lines l ON l.order_id = h.order_id
  AND l.logged_at BETWEEN h.logged_at - INTERVAL 10 MINUTE AND h.logged_at + INTERVAL 10 MINUTE
