-- A stretch can only start with its delivery, or where a preparation ends.
WITH starts AS (
    SELECT receipt_id, location_id, pickup AS idle_from_utc, delivered FROM kitchen_periods WHERE delivered IS NOT NULL
    UNION
    SELECT d.receipt_id, location_id, p.pickup, d.delivered
    FROM kitchen_periods d
    JOIN kitchen_periods p USING (location_id)
    WHERE p.begun IS NOT NULL AND d.pickup < p.pickup AND p.pickup < d.delivered
),
stretches AS (
    SELECT s.receipt_id, s.location_id, idle_from_utc, least(s.delivered, min(p.begun)) AS idle_until_utc
    FROM starts s
    LEFT JOIN kitchen_periods p ON p.location_id = s.location_id AND p.pickup > idle_from_utc
    GROUP BY s.receipt_id, s.location_id, idle_from_utc, s.delivered
)
SELECT *, (epoch_us(idle_until_utc) - epoch_us(idle_from_utc)) / 60e6 AS idle_minutes
FROM stretches
WHERE idle_from_utc < idle_until_utc
