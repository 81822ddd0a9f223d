SELECT DISTINCT primary_key, product_plu FROM basket_lines WHERE product_plu LIKE 'P%'
