SELECT * FROM order_feed UNION ALL BY NAME SELECT * FROM ingest_order_exports
