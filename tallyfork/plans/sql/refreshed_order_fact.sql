-- The order fact over the feeds and the export files together.
WITH order_feed AS (SELECT * FROM orders_with_exports), item_feed AS (SELECT * FROM items_with_exports)
SELECT * FROM {order_fact}
