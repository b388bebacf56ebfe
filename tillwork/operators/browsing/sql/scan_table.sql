SELECT id, name, price, stock, category_id, seller_id FROM shop_products
