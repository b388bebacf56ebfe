SELECT date_trunc('month', ordered_at)::DATE AS order_month, count(*) AS order_count FROM shop_orders GROUP BY ALL
