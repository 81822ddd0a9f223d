-- The order rows that aren't known to be bad. status_rank is null for a status that isn't listed.
SELECT
    *,
    list_position([
        'Delivered', 'Auto Finalized', 'In Delivery', 'Ready For Pickup', 'Prepared', 'Preparing', 'Accepted',
        'Platform Parsed', 'New', 'Scheduled', 'Cancel', 'Canceled', 'Failed Resolved', 'Failed',
        'Delivery Cancelled', 'Manual Retry', 'Failed Cancel'
    ], order_status) AS status_rank,
    IF(status_rank IS NULL, NULL, order_status) AS listed_status
FROM all_order_rows
ANTI JOIN order_exclusions USING (primary_key)
WHERE order_status IS DISTINCT FROM 'Duplicate'
