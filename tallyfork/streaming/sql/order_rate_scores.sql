-- Each site's scores, day by day. They are kept in 112ths, in which a quarter of the mean of 28 days is a whole number.
WITH RECURSIVE daily AS (
    SELECT
        location_id,
        timezone('Europe/Berlin', timezone('UTC', created_time_utc))::DATE AS day,
        count(DISTINCT receipt_id) AS orders
    FROM order_feed
    WHERE receipt_id IS NOT NULL AND location_id IS NOT NULL AND exported_at <= created_time_utc + INTERVAL 168 HOURS
    GROUP BY ALL
),
horizon AS (SELECT timezone('Europe/Berlin', timezone('UTC', max(exported_at)))::DATE - 8 AS last_day FROM order_feed),
scan(location_id, day, last_day, n, days_seen, baseline, up, down, is_shift) AS (
    SELECT location_id, min(day) - 1, last_day, 0::BIGINT, 0, 0::BIGINT, 0::BIGINT, 0::BIGINT, false
    FROM daily, horizon
    GROUP BY location_id, last_day
    UNION ALL
    SELECT
        s.location_id,
        s.day + 1,
        last_day,
        coalesce(orders, 0) AS today,
        IF(is_shift, 1, days_seen + 1) AS seen,
        IF(is_shift, 0, baseline) + IF(seen <= 28, today, 0),
        IF(seen <= 28, 0, greatest(0, up + 112 * today - 5 * baseline)) AS higher,
        IF(seen <= 28, 0, greatest(0, down + 3 * baseline - 112 * today)) AS lower,
        greatest(higher, lower) > 8 * baseline + 560
    FROM scan s
    LEFT JOIN daily d ON d.location_id = s.location_id AND d.day = s.day + 1
    WHERE s.day < last_day
)
SELECT * FROM scan
