SELECT primary_key, order_status AS kept_status, latest_status, latest_exported_at, export_count, gross_aov
FROM clean_orders
JOIN (
    SELECT
        primary_key,
        first(listed_status ORDER BY exported_at DESC, status_rank) AS latest_status,
        max(exported_at) AS latest_exported_at,
        count(DISTINCT exported_at) AS export_count
    FROM order_snapshots
    GROUP BY primary_key
) USING (primary_key)
WHERE order_status IS DISTINCT FROM latest_status
