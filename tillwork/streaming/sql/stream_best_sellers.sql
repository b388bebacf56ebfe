WITH windowed AS (
  SELECT logged_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, product_id, quantity
  FROM (SELECT DISTINCT * FROM line_feed)
  WHERE op = 'place' AND product_id IS NOT NULL AND quantity IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY sum(quantity) DESC, product_id)::INT AS place,
       product_id, sum(quantity)::BIGINT AS units_sold
FROM windowed
GROUP BY window_start, product_id
QUALIFY place <= 10
