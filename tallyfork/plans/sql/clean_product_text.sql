WITH typed_rows AS (SELECT product_plus, product_names FROM item_feed)
SELECT product_plus, product_names, product_plu, product_name, count(*) AS row_count
FROM {with_repaired_products}
GROUP BY ALL
