SELECT date_trunc('month', o.ordered_at)::DATE AS order_month, coalesce(sum(o.total_amount), 0) AS total_amount,
       avg(o.total_amount)::DOUBLE AS avg_order_value
FROM shop_orders o
GROUP BY ALL
