WITH sides AS (
    SELECT
        primary_key,
        primary_key_item,
        count(line_pos) AS basket_rows,
        count(*) - count(line_pos) AS item_rows,
        coalesce(sum(quantity), 0) AS basket_quantity,
        coalesce(sum(item_quantity), 0) AS item_quantity
    FROM (
        SELECT primary_key, primary_key_item, line_pos, quantity FROM basket_lines WHERE primary_key_item IS NOT NULL
        UNION ALL BY NAME
        SELECT matched_primary_key AS primary_key, primary_key_item, item_quantity FROM clean_items
    )
    GROUP BY ALL
)
SELECT
    * REPLACE (basket_quantity::DOUBLE AS basket_quantity, item_quantity::DOUBLE AS item_quantity),
    CASE
        WHEN item_rows = 0 THEN 'no_item_row'
        WHEN basket_rows = 0 THEN 'no_basket_line'
        WHEN basket_rows <> item_rows THEN 'row_count_differs'
        WHEN basket_quantity <> item_quantity THEN 'quantity_differs'
    END AS finding
FROM sides
WHERE finding IS NOT NULL
