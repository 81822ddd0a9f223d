SELECT
    file_name,
    count(*) AS row_count,
    count(*) FILTER (is_known) AS repeated_rows,
    coalesce(sum(item_price::DECIMAL(26, 2) * item_quantities) FILTER (is_known), 0)::DOUBLE / 100 AS repeated_value
FROM (
    SELECT *, EXISTS (
        SELECT * FROM item_feed f
        WHERE f.order_id = e.order_id
            AND (f.pickup_time_utc, f.sub_total, f.order_status, f.product_plus, f.product_names)
                IS NOT DISTINCT FROM (e.pickup_time_utc, e.sub_total, e.order_status, e.product_plus, e.product_names)
    ) AS is_known
    FROM ingest_item_exports e
)
GROUP BY file_name
HAVING repeated_rows > 0
