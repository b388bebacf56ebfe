WITH competing AS (
    SELECT id AS product_id, category_id, price,
        (SELECT coalesce(sum(quantity), 0) FROM shop_order_lines l WHERE l.product_id = p.id)::BIGINT AS units_sold, stock
    FROM shop_products p
    WHERE price IS NOT NULL AND stock IS NOT NULL AND category_id IN (SELECT id FROM shop_categories)
)
SELECT * FROM competing a
WHERE NOT EXISTS (
    SELECT 1 FROM competing b
    WHERE b.category_id = a.category_id AND b.price <= a.price AND b.units_sold >= a.units_sold AND b.stock >= a.stock
        AND (b.price < a.price OR b.units_sold > a.units_sold OR b.stock > a.stock)
)
