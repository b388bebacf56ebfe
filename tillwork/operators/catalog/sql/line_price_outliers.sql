WITH medians AS (
  SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
  FROM shop_order_lines
  WHERE unit_price IS NOT NULL
  GROUP BY product_id
  HAVING count(*) >= 5
)
SELECT id AS line_id, order_id, product_id, unit_price, median_price,
       if(unit_price > 3 * median_price, 'high', 'low') AS direction
FROM shop_order_lines JOIN medians USING (product_id)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
