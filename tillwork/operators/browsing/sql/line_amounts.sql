SELECT *, quantity * unit_price::DECIMAL(38, 2) AS amount FROM shop_order_lines
