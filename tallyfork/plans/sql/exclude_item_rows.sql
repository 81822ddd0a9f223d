SELECT
    primary_key, order_id, location, order_placed_date, order_placed_time, product_plu, product_name,
    item_price, item_quantity, matched_primary_key
FROM clean_items i
WHERE NOT EXISTS (
    SELECT * FROM item_exclusions x
    WHERE x.order_id = i.order_id AND x.location_name = i.location AND x.order_placed_time = i.order_placed_time
)
