-- When each order's preparation began, and when its delivery ended. Its pickup lies between.
SELECT
    receipt_id,
    location_id,
    pickup_time_utc AS pickup,
    delivery_time_in_minutes AS delivery_minutes,
    IF(preparation_time_in_minutes > 0, pickup - to_minutes(preparation_time_in_minutes), NULL) AS begun,
    IF(delivery_minutes > 0, pickup + to_minutes(delivery_minutes), NULL) AS delivered
FROM receipts
WHERE location_id IS NOT NULL AND pickup_time_utc IS NOT NULL
