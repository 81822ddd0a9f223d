WITH daily AS (
    SELECT location, order_placed_date, coalesce(sum(gross_aov), 0)::DECIMAL(28, 4) AS amount
    FROM completed_orders
    GROUP BY ALL
),
baselines AS (
    SELECT d.*, b.amount AS earlier, median(b.amount) OVER (PARTITION BY d.location, d.order_placed_date) AS typical
    FROM daily d
    LEFT JOIN daily b
        ON b.location = d.location AND d.order_placed_date - b.order_placed_date IN (7, 14, 21, 28, 35, 42, 49, 56)
)
SELECT
    location,
    order_placed_date,
    amount::DOUBLE AS revenue,
    count(earlier)::INTEGER AS baseline_days,
    IF(baseline_days >= 4, typical, NULL)::DOUBLE AS typical_revenue,
    IF(baseline_days >= 4, median(abs(earlier - typical)), NULL)::DOUBLE AS spread,
    (amount - typical)::DOUBLE / (1.4826 * nullif(spread, 0)) AS score,
    coalesce(abs(score) > 3.5, false) AS is_anomaly
FROM baselines
GROUP BY location, order_placed_date, amount, typical
