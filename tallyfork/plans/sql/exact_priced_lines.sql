SELECT
    primary_key, primary_key_alt, order_placed_date, order_placed_time, gross_aov,
    row_number() OVER (
        PARTITION BY primary_key_alt
        ORDER BY order_placed_date, order_placed_time, primary_key, line_pos, item_price, item_quantity
    ) AS item_index,
    line_pos, product_plu, product_name, quantity, item_price, item_quantity,
    coalesce(item_price::DECIMAL(26, 2) * quantity, 0) AS total_item_cost
FROM (
    SELECT l.*, coalesce(i.item_price, 0) AS item_price, coalesce(i.item_quantity, 0) AS item_quantity
    FROM reported_lines l
    LEFT JOIN clean_items i USING (primary_key_item)
)
