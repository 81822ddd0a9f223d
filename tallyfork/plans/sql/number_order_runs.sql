SELECT
    primary_key, primary_key_alt, item_index,
    (count_if(is_new_key) OVER (ORDER BY row_position))::BIGINT AS primary_key_index,
    row_position
FROM (
    SELECT
        *,
        row_number() OVER in_order AS row_position,
        primary_key_alt IS DISTINCT FROM lag(primary_key_alt) OVER in_order AS is_new_key
    FROM exact_priced_lines
    WINDOW in_order AS (ORDER BY order_placed_date, order_placed_time, primary_key, item_index)
)
