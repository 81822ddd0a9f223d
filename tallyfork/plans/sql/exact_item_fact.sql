SELECT
    primary_key, o.primary_key_alt, location, loc_with_brand, brand, order_id, o.order_placed_date, order_placed_time,
    channel, order_status, delivery_type, gross_aov, promotions_on_items, delivery_fee,
    rx_tip + driver_tip AS tips,
    is_test_order, payment_type, l.product_plu, l.product_name,
    coalesce(sum(item_price), 0) AS item_price,
    coalesce(sum(item_quantity), 0) AS item_quantity,
    coalesce(sum(total_item_cost), 0) AS total_item_cost,
    price, rev_share, dish_type, item_brand
FROM exact_cataloged_lines l
JOIN clean_orders o USING (primary_key)
WHERE l.product_name IS NOT NULL
GROUP BY ALL
