WITH shared AS (
    SELECT
        d.receipt_id,
        epoch_us(greatest(d.pickup, p.begun)) AS since,
        epoch_us(least(d.delivered, p.pickup)) AS until,
        max(until) OVER (
            PARTITION BY d.receipt_id ORDER BY since, p.receipt_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until
    FROM kitchen_periods d
    JOIN kitchen_periods p ON p.location_id = d.location_id AND p.begun < d.delivered AND d.pickup < p.pickup
)
SELECT
    receipt_id,
    location_id,
    delivery_minutes,
    count(since) AS overlapping_orders,
    coalesce(sum(until - since), 0)::DOUBLE / 60e6 AS overlap_minutes,
    sum(greatest(until - greatest(since, covered_until), 0))::DOUBLE / 60e6 AS busy_minutes
FROM kitchen_periods
LEFT JOIN shared USING (receipt_id)
WHERE delivered IS NOT NULL
GROUP BY ALL
