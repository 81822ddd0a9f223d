SELECT * FROM basket_lines WHERE order_placed_date >= DATE '2023-01-01'
