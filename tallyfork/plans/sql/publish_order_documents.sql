SELECT false AS is_quarantined, 2 AS layout, primary_key, gross_aov, line_pos, product_plu, product_name, quantity
FROM basket_lines
