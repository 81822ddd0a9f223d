WITH classes AS (
    SELECT *, CASE
        WHEN cleaned_name IS NULL THEN 'Unmapped'
        WHEN rev_share IN ('Food', 'Dessert', 'Drink') THEN rev_share
        ELSE 'Other'
    END AS class
    FROM catalog_history
)
SELECT
    date_trunc('month', order_placed_date)::DATE AS order_month,
    coalesce(past.class, 'Unmapped') AS class_then,
    coalesce(present.class, 'Unmapped') AS class_now,
    count(*) AS line_count,
    coalesce(sum(total_item_cost), 0)::DOUBLE AS revenue
FROM exact_folded_lines l
LEFT JOIN classes past
    ON past.product_plu = l.product_plu AND past.product_name IS NOT DISTINCT FROM l.product_name
    AND coalesce(past.valid_from, '-infinity') <= order_placed_date
    AND order_placed_date < coalesce(past.valid_to, 'infinity')
LEFT JOIN classes present
    ON present.product_plu = l.product_plu AND present.product_name IS NOT DISTINCT FROM l.product_name
    AND present.valid_to IS NULL
GROUP BY ALL
