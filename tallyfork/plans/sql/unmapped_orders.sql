SELECT
    location_name, primary_key_alt, brand, order_id, order_placed_date, order_placed_time,
    channel, order_status, delivery_type, gross_aov, promotions_on_items, delivery_fee, rx_tip, driver_tip,
    is_test_order, payment_type, product_plu, product_name
FROM order_snapshots
WHERE order_id IS NOT NULL AND location IS NULL
