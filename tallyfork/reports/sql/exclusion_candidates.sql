SELECT
    primary_key, primary_key_alt, gross_aov,
    first_value(primary_key) OVER in_time AS original_primary_key,
    count(*) OVER (PARTITION BY primary_key_alt) AS group_size,
    (order_placed_date - first_value(order_placed_date) OVER in_time)::INTEGER AS days_after,
    location = first_value(location) OVER in_time AS same_location
FROM clean_orders
WHERE NOT contains(primary_key_alt, ' - NaT - ')
WINDOW in_time AS (PARTITION BY primary_key_alt ORDER BY order_placed_date, order_placed_time, primary_key)
QUALIFY row_number() OVER in_time > 1
