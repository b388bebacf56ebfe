WITH members AS (
  SELECT id, date_trunc('month', registered_at)::DATE AS cohort_month,
         count(*) OVER (PARTITION BY date_trunc('month', registered_at)) AS cohort_size
  FROM shop_customers
)
SELECT cohort_month, date_diff('month', cohort_month, date_trunc('month', o.ordered_at))::INT AS month_offset,
       cohort_size, count(DISTINCT m.id) AS active_customers, count(*) AS order_count,
       count(DISTINCT m.id) / cohort_size AS retention
FROM members m JOIN shop_orders o ON o.customer_id = m.id AND o.ordered_at >= m.cohort_month
GROUP BY 1, 2, 3
