SELECT
    (3 - grouping(order_month) - grouping(location) - grouping(brand))::INTEGER AS detail_level,
    order_month,
    location,
    brand,
    count(*) AS order_count,
    coalesce(sum(COLUMNS([
        'gross_aov', 'food_aov', 'dessert_aov', 'drink_aov', 'promotions_on_items', 'delivery_fee', 'tips'
    ])), 0)::DOUBLE,
    sum(gross_aov)::DOUBLE / count(gross_aov) AS average_order_value
FROM (SELECT *, date_trunc('month', order_placed_date)::DATE AS order_month FROM exact_order_fact)
WHERE order_status IN ('Delivered', 'Auto Finalized') AND is_test_order IS NOT TRUE
GROUP BY ROLLUP (order_month, location, brand)
HAVING order_count > 0
