SELECT *
FROM clean_orders
JOIN (
    SELECT primary_key, count(*) AS snapshot_count, max(exported_at) AS last_exported_at
    FROM order_snapshots
    GROUP BY primary_key
) USING (primary_key)
