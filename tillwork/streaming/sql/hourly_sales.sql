-- What stream_close_hourly_sales returns beside correction_count, which depends on the batches.
WITH lines AS (
    SELECT DISTINCT seq, logged_at, date_trunc('hour', logged_at) AS sales_hour, quantity,
        coalesce(unit_price, price)::DECIMAL(28, 2) AS unit_price
    FROM line_feed LEFT JOIN shop_products ON id = product_id
    WHERE op = 'place'
)
SELECT sales_hour, sales_hour + INTERVAL 2 HOURS <= (SELECT max(logged_at) FROM lines) AS closed,
    count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(quantity * unit_price), 0)::DECIMAL(38, 2) AS revenue
FROM lines GROUP BY sales_hour
