WITH moments AS (
    SELECT DISTINCT location_id, unnest([begun, pickup]) AS moment FROM kitchen_periods WHERE begun IS NOT NULL
),
loads AS (
    SELECT m.location_id, moment, count(p.begun) >= 2 AS is_rush
    FROM moments m
    LEFT JOIN kitchen_periods p ON p.location_id = m.location_id AND p.begun <= moment AND moment < p.pickup
    GROUP BY ALL
),
turns AS (
    SELECT * FROM loads QUALIFY is_rush <> lag(is_rush, 1, false) OVER (PARTITION BY location_id ORDER BY moment)
),
rushes AS (
    SELECT
        location_id,
        moment AS rush_start_utc,
        lead(moment) OVER (PARTITION BY location_id ORDER BY moment) AS rush_end_utc
    FROM turns
    QUALIFY is_rush
)
SELECT
    location_id,
    rush_start_utc,
    rush_end_utc,
    receipt_id,
    (epoch_us(least(delivered, rush_end_utc)) - epoch_us(greatest(pickup, rush_start_utc))) / 60e6 AS shared_minutes
FROM rushes
JOIN kitchen_periods USING (location_id)
WHERE pickup < rush_end_utc AND rush_start_utc < delivered
