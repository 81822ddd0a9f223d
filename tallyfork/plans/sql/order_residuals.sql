SELECT
    primary_key_alt,
    primary_key,
    gross_aov::DOUBLE AS gross_aov,
    line_sum::DOUBLE AS total_item_cost,
    residual::DOUBLE AS price_difference
FROM unbalanced_orders
