-- What run_adhoc_reports runs when it is given no file. Copy it to start your own.

-- name: best_selling_products
WITH sold AS (
  SELECT product_id, coalesce(sum(quantity), 0) AS units_sold FROM shop_order_lines GROUP BY product_id
)
SELECT p.id AS product_id, p.name AS product_name, s.units_sold
FROM sold s JOIN shop_products p ON p.id = s.product_id
ORDER BY units_sold DESC, product_id
LIMIT 10;

-- name: top_customers_by_orders
WITH ordered AS (
  SELECT customer_id, count(*) AS order_count FROM shop_orders GROUP BY customer_id
)
SELECT c.id AS customer_id, c.first_name, c.last_name, o.order_count
FROM ordered o JOIN shop_customers c ON c.id = o.customer_id
ORDER BY order_count DESC, customer_id
LIMIT 10;

-- name: sales_by_category_and_seller
WITH sold AS (
  SELECT product_id, sum(quantity) AS units_sold, sum(quantity * unit_price) AS revenue
  FROM shop_order_lines
  GROUP BY product_id
), totals AS (
  SELECT p.category_id, p.seller_id, sum(s.units_sold) AS units_sold, sum(s.revenue) AS revenue
  FROM sold s JOIN shop_products p ON p.id = s.product_id
  GROUP BY p.category_id, p.seller_id
)
SELECT t.category_id, c.name AS category_name, t.seller_id, s.name AS seller_name, t.units_sold, t.revenue
FROM totals t
JOIN shop_categories c ON c.id = t.category_id
JOIN shop_sellers s ON s.id = t.seller_id;

-- name: monthly_order_counts
SELECT trunc(CAST(ordered_at AS DATE), 'month') AS order_month, count(*) AS order_count
FROM shop_orders
GROUP BY order_month;
