WITH visits AS (
  SELECT DISTINCT customer_id, ordered_at::DATE AS visit,
         min(ordered_at::DATE) OVER (PARTITION BY customer_id) AS earliest
  FROM shop_orders
  WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
), calendar AS (
  SELECT unnest(generate_series(min(visit), max(visit), INTERVAL 1 DAY))::DATE AS order_date FROM visits
)
SELECT order_date,
       count(DISTINCT customer_id) FILTER (visit = order_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (visit > order_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d,
       count(DISTINCT customer_id) FILTER (earliest = order_date) AS first_time_buyers
FROM calendar LEFT JOIN visits ON visit > order_date - 30 AND visit <= order_date
GROUP BY ALL
