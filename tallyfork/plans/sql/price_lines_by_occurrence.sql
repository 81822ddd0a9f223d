WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY primary_key, primary_key_item ORDER BY line_pos) AS occurrence
    FROM reported_lines
),
prices AS (
    SELECT
        matched_primary_key AS primary_key, primary_key_item, item_price, item_quantity, true AS is_there,
        row_number() OVER (
            PARTITION BY matched_primary_key, primary_key_item ORDER BY item_price, item_quantity
        ) AS occurrence
    FROM clean_items
)
SELECT
    primary_key, line_pos, product_plu, product_name,
    quantity::DOUBLE AS quantity,
    is_there IS NOT NULL AS is_matched,
    coalesce(item_price, 0)::DOUBLE AS item_price,
    coalesce(item_quantity, 0)::DOUBLE AS item_quantity,
    coalesce(item_price::DECIMAL(26, 2) * quantity, 0)::DOUBLE AS total_item_cost
FROM lines
LEFT JOIN prices USING (primary_key, primary_key_item, occurrence)
