SELECT * REPLACE (
    item_price::DOUBLE AS item_price,
    item_quantity::DOUBLE AS item_quantity,
    total_item_cost::DOUBLE AS total_item_cost
)
FROM exact_folded_lines
