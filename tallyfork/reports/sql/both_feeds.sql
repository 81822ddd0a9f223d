SELECT *, timezone('Europe/Berlin', timezone('UTC', created_time_utc))::DATE AS local_date
FROM (SELECT 'orders' AS feed, * FROM order_feed UNION ALL BY NAME SELECT 'items' AS feed, * FROM item_feed)
