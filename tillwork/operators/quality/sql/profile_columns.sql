WITH cells AS (
  SELECT 'shop_customers' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'shop_categories' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_categories) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'shop_sellers' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_sellers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'shop_products' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'shop_orders' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'shop_order_lines' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_order_lines) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
  SELECT table_name, column_name, cell, count(*) AS n,
         column_name IN ('first_name', 'last_name', 'email', 'city', 'name', 'address', 'payment_type') AS is_text
  FROM cells
  GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       CASE WHEN is_text THEN coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0)::BIGINT END AS blank_count,
       CASE WHEN is_text THEN max(length(cell))::INT END AS max_length
FROM counted
GROUP BY table_name, column_name, is_text
