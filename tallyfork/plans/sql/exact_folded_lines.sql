WITH with_successor AS (
    SELECT
        primary_key, primary_key_alt, order_placed_date, line_no, product_plu, product_name,
        item_price, item_quantity, total_item_cost,
        lead(struct_pack(name := product_name, price := item_price, cost := total_item_cost))
            OVER (PARTITION BY primary_key_alt ORDER BY line_no) AS successor
    FROM exact_balanced_lines
),
regular AS (
    SELECT * REPLACE (
        product_name || IF(successor.name = 'Regular', ' [Regular]', '') AS product_name,
        item_price + IF(successor.name = 'Regular', successor.price, 0) AS item_price,
        total_item_cost + IF(successor.name = 'Regular', successor.cost, 0) AS total_item_cost
    )
    FROM with_successor
),
large AS (
    SELECT * REPLACE (
        product_name || IF(successor.name = 'Large', ' [Large]', '') AS product_name,
        item_price + IF(successor.name = 'Large', successor.price, 0) AS item_price,
        total_item_cost + IF(successor.name = 'Large', successor.cost, 0) AS total_item_cost
    )
    FROM regular
    WHERE product_name IS DISTINCT FROM 'Regular'
)
SELECT * EXCLUDE (successor)
FROM large
WHERE product_name IS DISTINCT FROM 'Large' AND NOT (product_plu LIKE 'M-%' AND item_price = 0)
