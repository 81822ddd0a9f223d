SELECT DISTINCT i.* EXCLUDE (product_plu, product_name, item_price, item_quantity)
FROM prepared_items i
ANTI JOIN clean_orders o
    ON i.primary_key_alt = o.primary_key_alt AND i.order_status IS NOT DISTINCT FROM o.order_status
