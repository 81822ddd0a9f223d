SELECT receipt_id, previous_receipt_id, customer_id, location_id, gap // 1000000 AS gap_seconds, sub_total
FROM (
    SELECT
        *,
        lag(receipt_id) OVER alike AS previous_receipt_id,
        epoch_us(created_time_utc) - epoch_us(lag(created_time_utc) OVER alike) AS gap
    FROM receipts
    WHERE COLUMNS(['customer_id', 'location_id', 'created_time_utc', 'product_plus']) IS NOT NULL
    WINDOW alike AS (PARTITION BY customer_id, location_id, product_plus ORDER BY created_time_utc, receipt_id)
)
WHERE gap <= 600 * 1000000
