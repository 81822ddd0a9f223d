WITH order_feed AS (SELECT * FROM ingest_order_exports), item_feed AS (SELECT * FROM ingest_item_exports)
SELECT * REPLACE (nullif(product_plu, '') AS product_plu, nullif(product_name, '') AS product_name)
FROM (
    SELECT * FROM {run_records}
    UNION ALL SELECT 'raw_orders', NULL, NULL, product_plus, product_names, sub_total FROM order_feed
    UNION ALL SELECT 'raw_items', NULL, NULL, product_plus, product_names, item_price FROM item_feed
)
