WITH amounts AS (
    SELECT
        order_placed_date,
        gross_aov AS subtotals,
        IF(primary_key IN (SELECT primary_key FROM basket_lines), NULL, gross_aov) AS blank_baskets
    FROM clean_orders
    WHERE order_placed_date >= DATE '2023-01-01'
    UNION ALL BY NAME SELECT order_placed_date, total_item_cost AS priced FROM exact_priced_lines
    UNION ALL BY NAME SELECT order_placed_date, total_item_cost AS balanced FROM exact_balanced_lines
    UNION ALL BY NAME SELECT order_placed_date, total_item_cost AS folded FROM exact_folded_lines
    UNION ALL BY NAME SELECT order_placed_date, total_item_cost AS mapped FROM exact_item_fact
    UNION ALL BY NAME SELECT order_placed_date, food_aov + dessert_aov + drink_aov AS classified FROM exact_order_fact
)
SELECT
    date_trunc('month', order_placed_date)::DATE AS order_month,
    coalesce(sum(COLUMNS(* EXCLUDE (order_placed_date))), 0)::DOUBLE,
    (coalesce(sum(subtotals), 0)::DECIMAL(38, 5) - coalesce(sum(classified), 0))::DOUBLE AS leakage
FROM amounts
GROUP BY order_month
