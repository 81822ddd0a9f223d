WITH outcomes AS (
    SELECT *, CASE
        WHEN order_status IN ('Delivered', 'Auto Finalized') THEN 'completed'
        WHEN order_status IN ('Cancel', 'Canceled', 'Delivery Cancelled') THEN 'cancelled'
        WHEN order_status IN ('Failed', 'Failed Resolved', 'Failed Cancel', 'Manual Retry') THEN 'failed'
        WHEN order_status IS NULL THEN 'unknown'
        ELSE 'open'
    END AS outcome
    FROM clean_orders
    WHERE is_test_order IS NOT TRUE
)
SELECT
    loc_with_brand,
    date_trunc('month', order_placed_date)::DATE AS order_month,
    count(*) FILTER (outcome = 'completed') AS completed_orders,
    count(*) FILTER (outcome = 'cancelled') AS cancelled_orders,
    count(*) FILTER (outcome = 'failed') AS failed_orders,
    count(*) FILTER (outcome = 'unknown') AS unknown_orders,
    count(*) FILTER (outcome = 'open') AS open_orders,
    coalesce(sum(gross_aov) FILTER (outcome IN ('cancelled', 'failed')), 0)::DOUBLE AS lost_value,
    (cancelled_orders + failed_orders) / count(*) AS lost_share
FROM outcomes
GROUP BY loc_with_brand, order_month
