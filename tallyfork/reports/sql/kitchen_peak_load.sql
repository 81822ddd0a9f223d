WITH preparations AS (
    SELECT
        receipt_id,
        location_id,
        pickup_time_utc - to_minutes(preparation_time_in_minutes) AS begun,
        pickup_time_utc AS done
    FROM receipts
    WHERE location_id IS NOT NULL AND pickup_time_utc IS NOT NULL AND preparation_time_in_minutes > 0
),
loads AS (
    SELECT a.receipt_id, a.location_id, a.begun, count(*) AS orders_in_work
    FROM preparations a
    JOIN preparations b ON a.location_id = b.location_id AND b.begun <= a.begun AND a.begun < b.done
    GROUP BY ALL
)
SELECT
    location_id,
    timezone('Europe/Berlin', timezone('UTC', begun))::DATE AS kitchen_date,
    count(*) AS order_count,
    max(orders_in_work) AS peak_load,
    first(begun ORDER BY orders_in_work DESC, begun) AS peak_at_utc
FROM loads
GROUP BY ALL
