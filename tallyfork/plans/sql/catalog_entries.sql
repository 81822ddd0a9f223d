SELECT product_name, product_plu, cleaned_name, price, rev_share, dish_type, item_brand
FROM item_catalog
QUALIFY row_number() OVER (
    PARTITION BY product_name, product_plu ORDER BY cleaned_name, price, rev_share, dish_type, item_brand
) = 1
