SELECT
    source_name,
    product_plu,
    count(*) AS line_count,
    count(DISTINCT primary_key) AS order_count,
    coalesce(sum(total_item_cost), 0)::DOUBLE AS lost_revenue,
    min(order_placed_date) AS first_date,
    max(order_placed_date) AS last_date,
    EXISTS (
        SELECT * FROM item_catalog c
        WHERE c.product_plu = l.product_plu AND c.product_name IS NOT DISTINCT FROM l.source_name
    ) AS is_pending,
    rank() OVER (ORDER BY coalesce(sum(total_item_cost), 0) DESC) AS backlog_rank
FROM exact_cataloged_lines l
WHERE product_name IS NULL
GROUP BY source_name, product_plu
