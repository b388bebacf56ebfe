"""Shop dataset small enough to verify by hand. All people and addresses are synthetic.

Customers 1 and 3 share a name, as do products 2 and 4. Line 1 is priced below the catalog price, order 2 has two
lines for the same product, and order 4 has an incorrect total. The last row of each parent table has no child rows.
"""

SMALL_SHOP = {
    "shop_customers": [
        (1, "Ayşe", "Yılmaz", "ayse@example.com", "İstanbul", "2023-11-05 09:00:00"),
        (2, "Mehmet", "Kaya", "mehmet@example.com", "Ankara", "2023-11-20 10:30:00"),
        (3, "Ayşe", "Yılmaz", "ayse2@example.com", "Çorum", "2023-12-01 00:00:00"),
        (4, "Deniz", "Işık", "deniz@example.com", None, "2024-01-15 18:45:00"),
    ],
    "shop_categories": [(1, "Elektronik"), (2, "Kitap"), (3, "Giyim"), (4, "Oyuncak")],
    "shop_sellers": [
        (1, "Satıcı A", "İstanbul"),
        (2, "Satıcı B", "İzmir"),
        (3, "Satıcı C", None),
    ],
    "shop_products": [
        (1, "Kulaklık", "500.00", 10, 1, 1),
        (2, "Kablo", "50.00", 100, 1, 1),
        (3, "Roman", "80.00", 0, 2, 2),
        (4, "Kablo", "45.50", 3, 1, 2),
        (5, "Ceket", "900.00", 7, 3, 1),
    ],
    "shop_orders": [
        (1, 1, "2024-01-10 12:00:00", "550.00", "credit_card"),
        (2, 1, "2024-01-31 23:59:59", "240.00", "bank_transfer"),
        (3, 2, "2024-02-01 00:00:00", "141.00", "credit_card"),
        (4, 2, "2024-04-15 08:00:00", "499.00", "cash_on_delivery"),
        (5, 3, "2025-01-05 16:20:00", "0.00", "credit_card"),
    ],
    "shop_order_lines": [
        (1, 1, 1, 1, "450.00"),
        (2, 1, 2, 2, "50.00"),
        (3, 2, 3, 2, "80.00"),
        (4, 2, 3, 1, "80.00"),
        (5, 3, 2, 1, "50.00"),
        (6, 3, 4, 2, "45.50"),
        (7, 4, 1, 1, "500.00"),
    ],
}
