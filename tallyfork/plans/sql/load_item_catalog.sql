WITH delivered AS (
    SELECT nullif(regexp_replace(COLUMNS(* EXCLUDE (price)), '[^\x00-\xFF]', '?', 'g'), ''), price FROM item_catalog
)
SELECT
    product_name, product_plu, cleaned_name, price, rev_share, dish_type, item_brand,
    count(*) OVER product AS entry_count,
    cleaned_name IS NULL AS is_pending,
    count(DISTINCT (cleaned_name, price, rev_share, dish_type, item_brand))
        FILTER (cleaned_name IS NOT NULL) OVER product > 1 AS is_conflicting
FROM delivered
WINDOW product AS (PARTITION BY product_name, product_plu)
QUALIFY row_number() OVER (product ORDER BY cleaned_name, price, rev_share, dish_type, item_brand) = 1
