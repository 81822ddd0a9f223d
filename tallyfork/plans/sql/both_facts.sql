-- Each row of the order fact, with all the order's rows of the item fact.
SELECT o.*, i.* EXCLUDE (primary_key)
FROM order_fact o
JOIN (
    SELECT primary_key, list(i ORDER BY i) AS items, count(*) AS item_rows, sum(total_item_cost)::DOUBLE AS item_total
    FROM exact_item_fact i
    GROUP BY primary_key
) i USING (primary_key)
