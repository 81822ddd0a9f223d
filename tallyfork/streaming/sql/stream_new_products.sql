SELECT
    product_plu, product_name, count(*) AS row_count,
    min(exported_at) AS first_seen_at, max(exported_at) AS last_seen_at
FROM all_item_rows i
WHERE product_name NOT IN ('Regular', 'Large')
    AND NOT (product_plu LIKE 'M-%' AND coalesce(item_price, 0) = 0)
    AND NOT EXISTS (
        SELECT * FROM item_catalog c
        WHERE c.cleaned_name IS NOT NULL
            AND c.product_plu = i.product_plu
            AND c.product_name IN (i.product_name, i.product_name || ' [Regular]', i.product_name || ' [Large]')
    )
GROUP BY ALL
