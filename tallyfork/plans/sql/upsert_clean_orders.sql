WITH order_feed AS (SELECT * FROM orders_with_exports)
SELECT
    new.*,
    CASE
        WHEN old.primary_key IS NULL THEN 'inserted' WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged'
    END AS change_kind
FROM {clean_orders} new
LEFT JOIN clean_orders old ON old.primary_key = new.primary_key
