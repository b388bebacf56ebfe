SELECT id AS order_id, customer_id, ordered_at, row_number() OVER history AS order_number,
       (ordered_at::DATE - lag(ordered_at::DATE) OVER history)::INT AS days_since_previous,
       sum(coalesce(total_amount, 0)) OVER history AS running_amount
FROM shop_orders
WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY ordered_at, id)
