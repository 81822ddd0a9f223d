-- One row per till receipt, with the greatest value of each field.
SELECT
    *,
    timezone('Europe/Berlin', timezone('UTC', created_time_utc))::DATE AS local_date
FROM (SELECT receipt_id, max(COLUMNS(* EXCLUDE (receipt_id))) FROM order_feed WHERE receipt_id IS NOT NULL GROUP BY 1)
