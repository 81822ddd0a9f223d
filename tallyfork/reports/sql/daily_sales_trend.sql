WITH calendar AS (
    SELECT location, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS sales_date
    FROM (
        SELECT location, min(order_placed_date) AS first_day, max(order_placed_date) AS last_day
        FROM completed_orders
        GROUP BY location
    )
),
daily AS (
    SELECT c.location, sales_date, count(primary_key) AS order_count, coalesce(sum(gross_aov), 0) AS amount
    FROM calendar c
    LEFT JOIN completed_orders o ON o.location = c.location AND order_placed_date = sales_date
    GROUP BY ALL
)
SELECT
    location,
    sales_date,
    order_count,
    amount::DOUBLE AS revenue,
    (sum(amount) OVER (in_time ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
    (sum(amount) OVER (PARTITION BY location, date_trunc('month', sales_date) ORDER BY sales_date))::DOUBLE
        AS month_to_date,
    (amount - lag(amount, 7) OVER in_time)::DOUBLE / nullif(lag(amount, 7) OVER in_time, 0) AS week_change
FROM daily
WINDOW in_time AS (PARTITION BY location ORDER BY sales_date)
