SELECT * FROM item_feed UNION ALL BY NAME SELECT * FROM ingest_item_exports
