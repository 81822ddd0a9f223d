SELECT
    row_number() OVER (ORDER BY order_placed_date, order_placed_time, primary_key) AS row_position,
    * REPLACE (
        nullif(location, '') AS location,
        nullif(channel, '') AS channel,
        nullif(delivery_type, '') AS delivery_type,
        nullif(payment_type, '') AS payment_type
    )
FROM order_fact
