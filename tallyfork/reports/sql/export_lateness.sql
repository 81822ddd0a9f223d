WITH lags AS (
    SELECT
        feed,
        date_trunc('month', local_date)::DATE AS order_month,
        floor((epoch_us(exported_at) - epoch_us(created_time_utc)) / 3600000000)::BIGINT AS lag_hours,
        timezone('Europe/Berlin', timezone('UTC', exported_at))::DATE AS export_date
    FROM both_feeds
    WHERE created_time_utc IS NOT NULL
)
SELECT
    feed,
    order_month,
    count(*) AS row_count,
    list(lag_hours ORDER BY lag_hours)[(50 * row_count + 99) // 100] AS p50_hours,
    list(lag_hours ORDER BY lag_hours)[(95 * row_count + 99) // 100] AS p95_hours,
    list(lag_hours ORDER BY lag_hours)[(99 * row_count + 99) // 100] AS p99_hours,
    max(lag_hours) AS max_hours,
    count(*) FILTER (export_date > order_month + INTERVAL 1 MONTH + INTERVAL 2 DAYS) AS after_close_rows
FROM lags
GROUP BY feed, order_month
