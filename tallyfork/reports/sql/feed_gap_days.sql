WITH days AS (
    SELECT DISTINCT feed, location_id, local_date
    FROM both_feeds
    WHERE location_id IS NOT NULL AND local_date IS NOT NULL
),
gaps AS (
    SELECT
        feed,
        location_id,
        local_date + 1 AS gap_start,
        lead(local_date) OVER (PARTITION BY feed, location_id ORDER BY local_date) - 1 AS gap_end
    FROM days
)
SELECT
    *,
    (gap_end - gap_start + 1)::INTEGER AS gap_days,
    (
        SELECT count(*) FROM days d
        WHERE d.feed <> g.feed AND d.location_id = g.location_id AND local_date BETWEEN gap_start AND gap_end
    ) AS other_feed_days
FROM gaps g
WHERE gap_start <= gap_end
