WITH order_feed AS (SELECT * FROM ingest_order_exports), item_feed AS (SELECT * FROM ingest_item_exports)
SELECT * FROM {control_totals}
