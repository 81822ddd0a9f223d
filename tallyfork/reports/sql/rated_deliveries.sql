SELECT receipt_id, location_id, delivery_cost, delivery_time_in_minutes, sub_total
FROM receipts
WHERE location_id IS NOT NULL AND delivery_cost IS NOT NULL AND sub_total IS NOT NULL
    AND delivery_time_in_minutes BETWEEN 1 AND 180
