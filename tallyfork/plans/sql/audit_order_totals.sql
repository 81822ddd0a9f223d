SELECT
    *,
    (gross_aov - total_item_cost)::DECIMAL(18, 2) AS price_difference,
    CASE
        WHEN total_item_cost = gross_aov THEN 'OK'
        WHEN total_item_cost % nullif(gross_aov, 0) = 0 THEN 'Multiple Entries'
        ELSE 'Price Discrepancies'
    END AS aov_check
FROM (
    SELECT
        primary_key,
        coalesce(sum(total_item_cost), 0)::DECIMAL(18, 2) AS total_item_cost,
        first(gross_aov ORDER BY order_placed_time, primary_key_alt) AS gross_aov
    FROM clean_items
    WHERE primary_key IS NOT NULL
    GROUP BY primary_key
)
