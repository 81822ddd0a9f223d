WITH unpriced AS (
    SELECT l.*, o.location
    FROM reported_lines l
    JOIN clean_orders o USING (primary_key)
    ANTI JOIN clean_items USING (primary_key_item)
    WHERE l.product_plu <> 'Missing'
),
evidence AS (
    SELECT location, product_plu, order_placed_date, item_price, count(*) AS times
    FROM clean_items
    WHERE item_price IS NOT NULL
    GROUP BY ALL
)
SELECT
    primary_key, line_pos, u.location, u.product_plu,
    e.order_placed_date AS price_date,
    item_price AS estimated_price,
    (item_price::DECIMAL(26, 2) * quantity)::DOUBLE AS estimated_total
FROM unpriced u
LEFT JOIN evidence e
    ON e.location = u.location AND e.product_plu = u.product_plu AND e.order_placed_date <= u.order_placed_date
QUALIFY row_number() OVER (PARTITION BY primary_key, line_pos ORDER BY price_date DESC, times DESC, item_price) = 1
