WITH sold AS (
    SELECT
        primary_key,
        location,
        isodow(order_placed_date)::INTEGER AS weekday,
        hour(order_placed_time::TIME)::INTEGER AS order_hour,
        count(DISTINCT order_placed_date) OVER (PARTITION BY location, weekday) AS trading_days
    FROM completed_orders
)
SELECT
    location, weekday, order_hour, product_plu,
    count(DISTINCT primary_key) AS order_count,
    coalesce(sum(quantity), 0)::DOUBLE AS quantity,
    trading_days,
    coalesce(sum(quantity), 0)::DOUBLE / trading_days AS mean_quantity
FROM sold
JOIN basket_lines USING (primary_key)
WHERE product_plu <> 'Missing'
GROUP BY location, weekday, order_hour, product_plu, trading_days
