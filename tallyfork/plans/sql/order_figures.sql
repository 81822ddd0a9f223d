SELECT
    o.primary_key,
    o.order_status,
    o.gross_aov,
    count(i.matched_primary_key) AS item_rows,
    coalesce(sum(i.total_item_cost), 0)::DOUBLE AS item_cost
FROM clean_orders o
LEFT JOIN clean_items i ON i.matched_primary_key = o.primary_key
GROUP BY ALL
