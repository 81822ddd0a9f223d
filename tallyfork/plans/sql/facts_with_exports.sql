WITH order_feed AS (SELECT * FROM orders_with_exports), item_feed AS (SELECT * FROM items_with_exports)
SELECT * FROM {both_facts}
