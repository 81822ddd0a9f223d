-- The order fact, with a stand-in for each step that loses or inflates money.
WITH under_any_status AS (SELECT * REPLACE (order_status AS listed_status) FROM {order_snapshots}),
order_snapshots AS (SELECT * FROM under_any_status),
clean_orders AS (SELECT * FROM {clean_orders}),
lines AS (
    SELECT *, row_number() OVER (PARTITION BY primary_key, primary_key_item ORDER BY line_pos) AS occurrence
    FROM {reported_lines}
),
prices AS (
    SELECT
        matched_primary_key AS primary_key, primary_key_item, item_price, item_quantity,
        row_number() OVER (
            PARTITION BY matched_primary_key, primary_key_item ORDER BY item_price, item_quantity
        ) AS occurrence
    FROM {clean_items} i
    ANTI JOIN item_exclusions x
        ON x.order_id = i.order_id AND x.location_name = i.location AND x.order_placed_time = i.order_placed_time
),
exact_priced_lines AS (
    SELECT
        l.*,
        row_number() OVER (
            PARTITION BY primary_key_alt ORDER BY order_placed_date, order_placed_time, l.primary_key, line_pos
        ) AS item_index,
        coalesce(p.item_price, 0) AS item_price,
        coalesce(p.item_quantity, 0) AS item_quantity,
        coalesce(p.item_price::DECIMAL(26, 2) * quantity, 0) AS total_item_cost
    FROM lines l
    LEFT JOIN prices p USING (primary_key, primary_key_item, occurrence)
),
exact_cataloged_lines AS (
    SELECT * REPLACE (coalesce(product_name, source_name, product_plu) AS product_name) FROM {exact_cataloged_lines}
)
SELECT f.* REPLACE ((coalesce(o.rx_tip, 0) + coalesce(o.driver_tip, 0))::DOUBLE AS tips)
FROM {order_fact} f
JOIN clean_orders o ON o.primary_key = f.primary_key
