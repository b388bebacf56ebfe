WITH steps AS (
    SELECT id AS product_id, NULL::TIMESTAMP AS time, coalesce(stock, 0) AS delta FROM shop_products
    UNION ALL
    SELECT product_id, moved_at, delta FROM (SELECT DISTINCT * FROM stock_movements)
    WHERE moved_at IS NOT NULL AND delta IS NOT NULL
), balances AS (
    SELECT product_id, time, sum(sum(delta)) OVER (PARTITION BY product_id ORDER BY time NULLS FIRST) <= 0 AS is_out
    FROM steps WHERE product_id IN (SELECT id FROM shop_products) GROUP BY product_id, time
), turns AS (
    SELECT * FROM balances
    QUALIFY is_out IS DISTINCT FROM lag(is_out) OVER (PARTITION BY product_id ORDER BY time NULLS FIRST)
), stockouts AS (
    SELECT product_id, sum(is_out::INT) OVER in_time AS number, time AS since, lead(time) OVER in_time AS until
    FROM turns WINDOW in_time AS (PARTITION BY product_id ORDER BY time NULLS FIRST) QUALIFY is_out
), prices AS (
    SELECT id AS product_id, NULL::TIMESTAMP AS time, price FROM shop_products
    UNION ALL
    SELECT product_id, logged_at, arg_max(price, seq) FROM catalog_feed
    WHERE op IN ('set_price', 'upsert_product') AND price IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM prices
    QUALIFY time IS NULL OR price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY time NULLS FIRST)
), periods AS (
    SELECT product_id, row_number() OVER in_time AS number, price, time AS since, lead(time) OVER in_time AS until
    FROM changes WINDOW in_time AS (PARTITION BY product_id ORDER BY time NULLS FIRST)
)
SELECT product_id, s.number::INT AS stockout_number, p.number::INT AS price_number, price,
    greatest(s.since, p.since) AS overlap_from, least(s.until, p.until) AS overlap_until
FROM stockouts s JOIN periods p USING (product_id)
WHERE coalesce(overlap_from < overlap_until, true)
