SELECT
    primary_key_item,
    count(DISTINCT (l.primary_key, line_pos)) AS line_count,
    count(*) // line_count AS item_rows,
    count(*) - line_count AS surplus_rows,
    count(DISTINCT item_price) AS distinct_prices,
    coalesce(sum(item_price::DECIMAL(26, 2) * quantity), 0)::DOUBLE AS priced_total
FROM reported_lines l
JOIN clean_items USING (primary_key_item)
GROUP BY primary_key_item
HAVING item_rows > 1
