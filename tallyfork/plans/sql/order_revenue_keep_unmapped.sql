WITH classified AS (
    SELECT primary_key, total_item_cost, CASE
        WHEN product_plu = 'x-xx-xxxx-x' THEN 'Balancing'
        WHEN product_name IS NULL THEN 'Unmapped'
        WHEN rev_share IN ('Food', 'Dessert', 'Drink') THEN rev_share
        ELSE 'Other'
    END AS class
    FROM exact_cataloged_lines
)
SELECT
    primary_key,
    gross_aov::DOUBLE AS gross_aov,
    coalesce(sum(total_item_cost) FILTER (class = 'Food'), 0)::DOUBLE AS food_aov,
    coalesce(sum(total_item_cost) FILTER (class = 'Dessert'), 0)::DOUBLE AS dessert_aov,
    coalesce(sum(total_item_cost) FILTER (class = 'Drink'), 0)::DOUBLE AS drink_aov,
    coalesce(sum(total_item_cost) FILTER (class = 'Other'), 0)::DOUBLE AS other_aov,
    coalesce(sum(total_item_cost) FILTER (class = 'Unmapped'), 0)::DOUBLE AS unmapped_aov,
    coalesce(sum(total_item_cost) FILTER (class = 'Balancing'), 0)::DOUBLE AS balancing_aov,
    (coalesce(rx_tip, 0) + coalesce(driver_tip, 0))::DOUBLE AS tips
FROM classified
JOIN clean_orders USING (primary_key)
GROUP BY ALL
