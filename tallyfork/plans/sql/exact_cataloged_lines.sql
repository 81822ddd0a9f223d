SELECT
    primary_key, primary_key_alt, order_placed_date, line_no, l.product_plu,
    l.product_name AS source_name,
    c.cleaned_name AS product_name,
    item_price, item_quantity, total_item_cost, price, rev_share, dish_type, item_brand
FROM exact_folded_lines l
LEFT JOIN catalog_entries c ON l.product_plu = c.product_plu AND l.product_name IS NOT DISTINCT FROM c.product_name
