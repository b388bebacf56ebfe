WITH taken AS (
    SELECT DISTINCT seq, product_id, moved_at, delta FROM stock_movements
    WHERE moved_at IS NOT NULL AND delta IS NOT NULL AND product_id IN (SELECT id FROM shop_products)
), steps AS (
    SELECT id AS product_id, TIMESTAMP '2026-01-01' AS time, coalesce(stock, 0) AS delta FROM shop_products
    UNION ALL
    SELECT product_id, greatest(moved_at, TIMESTAMP '2026-01-01'), delta FROM taken
), balances AS (
    SELECT product_id, time, sum(sum(delta)) OVER (PARTITION BY product_id ORDER BY time) AS balance
    FROM steps GROUP BY product_id, time
), turns AS (
    SELECT product_id, time, balance <= 5 AS low FROM balances
    QUALIFY low IS DISTINCT FROM lag(balance <= 5) OVER (PARTITION BY product_id ORDER BY time)
), spells AS (
    SELECT product_id, time AS low_since, time + INTERVAL 72 HOURS AS alert_at,
        lead(time) OVER (PARTITION BY product_id ORDER BY time) AS recovered_at
    FROM turns QUALIFY low
)
SELECT s.product_id, low_since, alert_at, balance::BIGINT AS stock_at_alert, recovered_at
FROM spells s ASOF JOIN balances b ON b.product_id = s.product_id AND alert_at >= b.time
WHERE coalesce(recovered_at > alert_at, true) AND alert_at <= (SELECT max(moved_at) FROM taken)
