WITH exports AS (
    SELECT primary_key_alt, order_status, exported_at, count(*) AS item_rows
    FROM all_item_rows
    WHERE primary_key_alt IS NOT NULL AND order_status IS DISTINCT FROM 'Duplicate'
    GROUP BY ALL
)
SELECT i.*, min(o.exported_at) AS order_exported_at, min(o.exported_at) IS NULL AS is_orphan
FROM exports i
LEFT JOIN all_order_rows o
    ON o.primary_key_alt = i.primary_key_alt AND o.order_status IS NOT DISTINCT FROM i.order_status
    AND o.exported_at BETWEEN i.exported_at - INTERVAL 72 HOURS AND i.exported_at + INTERVAL 72 HOURS
GROUP BY ALL
