SELECT
    receipt_id,
    min(exported_at) AS first_seen_at,
    first_seen_at + INTERVAL 48 HOURS AS deadline_at,
    min(exported_at) FILTER (
        regexp_matches(replace(upper(order_status), ' ', '_'), '^(DELIVERED|AUTO_FINALIZED|DUPLICATE)$|CANCEL|FAILED')
    ) AS closed_at
FROM order_feed
WHERE receipt_id IS NOT NULL
GROUP BY receipt_id
HAVING (closed_at IS NULL OR closed_at > deadline_at) AND deadline_at < (SELECT max(exported_at) FROM order_feed)
