-- The records of the twelve outputs of a full run, with their places in those that are sorted.
WITH facts AS (
    SELECT 'item_fact' AS output_name, *, total_item_cost AS amount FROM item_fact
    UNION ALL BY NAME
    SELECT 'order_fact' AS output_name, *, gross_aov AS amount FROM order_fact
)
SELECT stage AS output_name, row_position, primary_key, product_plu, product_name, amount FROM publish_stage_csvs
UNION ALL
SELECT
    output_name,
    row_number() OVER (
        PARTITION BY output_name
        ORDER BY order_placed_date, order_placed_time, primary_key, product_plu, product_name, amount
    ),
    primary_key, product_plu, product_name, amount
FROM facts
UNION ALL SELECT 'audit_orphan_items', NULL, primary_key, NULL, NULL, total_item_cost FROM audit_orphan_items
UNION ALL SELECT replace(lower(aov_check), ' ', '_'), NULL, primary_key, NULL, NULL, price_difference
    FROM audit_order_totals WHERE aov_check <> 'OK'
UNION ALL SELECT 'extend_catalog', NULL, NULL, product_plu, product_name, price FROM extend_catalog
