SELECT
    location_id,
    date_trunc('hour', created_time_utc) AS hour_start_utc,
    count(*) AS order_count,
    coalesce(sum(sub_total), 0)::DOUBLE AS revenue
FROM (
    SELECT DISTINCT receipt_id, location_id, created_time_utc, sub_total
    FROM order_feed
    WHERE receipt_id IS NOT NULL
        AND location_id IS NOT NULL
        AND replace(upper(order_status), ' ', '_') IN ('DELIVERED', 'AUTO_FINALIZED')
        AND exported_at <= created_time_utc + INTERVAL 168 HOURS
)
GROUP BY ALL
