WITH counted AS (
    SELECT
        customer_id, receipt_id, created_time_utc, sub_total,
        created_time_utc - lag(created_time_utc) OVER (PARTITION BY customer_id ORDER BY created_time_utc) AS pause
    FROM order_feed
    WHERE customer_id IS NOT NULL AND receipt_id IS NOT NULL AND exported_at <= created_time_utc + INTERVAL 168 HOURS
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY customer_id ORDER BY created_time_utc) AS visit
    FROM counted
),
visit_orders AS (
    SELECT
        customer_id, visit, receipt_id,
        min(created_time_utc) AS first_row, max(created_time_utc) AS last_row,
        count(*) AS copies, max(sub_total) AS spend
    FROM numbered
    GROUP BY ALL
)
SELECT
    customer_id,
    min(first_row) AS first_order_utc,
    max(last_row) AS last_order_utc,
    sum(copies)::BIGINT AS row_count,
    count(*) AS order_count,
    coalesce(sum(spend), 0)::DOUBLE AS spend
FROM visit_orders
GROUP BY customer_id, visit
