SELECT
    row_number() OVER (
        ORDER BY order_placed_date, order_placed_time, primary_key,
            product_plu, product_name, price, rev_share, dish_type, item_brand
    ) AS row_position,
    * REPLACE (
        nullif(location, '') AS location,
        nullif(channel, '') AS channel,
        nullif(delivery_type, '') AS delivery_type,
        nullif(payment_type, '') AS payment_type,
        nullif(product_name, '') AS product_name,
        nullif(rev_share, '') AS rev_share,
        nullif(dish_type, '') AS dish_type,
        nullif(item_brand, '') AS item_brand
    )
FROM item_fact
