SELECT
    primary_key, primary_key_alt, order_placed_date, order_placed_time, gross_aov,
    row_number() OVER (PARTITION BY primary_key_alt ORDER BY is_balancing, item_index) AS line_no,
    item_index, is_balancing, product_plu, product_name, item_price, item_quantity, total_item_cost
FROM (
    SELECT *, false AS is_balancing FROM exact_priced_lines
    UNION ALL BY NAME
    SELECT
        primary_key, primary_key_alt, order_placed_date, order_placed_time, gross_aov,
        true AS is_balancing,
        500 AS item_index,
        'x-xx-xxxx-x' AS product_plu,
        'Balancing Item' AS product_name,
        residual AS item_price,
        1 AS item_quantity,
        residual AS total_item_cost
    FROM unbalanced_orders
)
