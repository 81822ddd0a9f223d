SELECT raw_order_id, order_id, location, order_placed_date, order_placed_time, primary_key, primary_key_alt
FROM all_order_rows
