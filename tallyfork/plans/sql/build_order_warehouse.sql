SELECT
    o.primary_key, o.location, o.order_placed_date, o.order_status, o.delivery_type, o.payment_type, o.gross_aov,
    i.matched_primary_key IS NOT NULL AS has_item,
    i.product_plu, i.product_name, i.item_price, i.item_quantity, i.total_item_cost
FROM clean_orders o
LEFT JOIN clean_items i ON i.matched_primary_key = o.primary_key
