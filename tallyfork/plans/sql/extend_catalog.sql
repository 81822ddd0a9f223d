SELECT *, false AS is_new FROM catalog_entries
UNION ALL BY NAME
SELECT *, true AS is_new
FROM (
    SELECT source_name AS product_name, product_plu FROM exact_cataloged_lines
    EXCEPT
    SELECT product_name, product_plu FROM item_catalog
)
