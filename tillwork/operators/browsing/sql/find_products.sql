SELECT *
FROM shop_products
WHERE category_id IN (SELECT id FROM shop_categories WHERE name = 'Elektronik')
  AND price BETWEEN 500 AND 1500
  AND stock <= 20
