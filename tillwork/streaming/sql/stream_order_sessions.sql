WITH placed AS (
  SELECT *,
         ordered_at > lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at) + INTERVAL 30 MINUTE AS starts
  FROM order_feed
  WHERE op = 'place' AND order_id IS NOT NULL AND customer_id IS NOT NULL AND ordered_at IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY ordered_at) AS session_number FROM placed
)
SELECT customer_id, min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at,
       count(DISTINCT order_id) AS order_count
FROM numbered
GROUP BY customer_id, session_number
