WITH raw_rows AS (SELECT * FROM item_feed)
SELECT * REPLACE (
    IF(product_plu[1] IN ('P', 'M'), product_plu, 'Missing') AS product_plu,
    regexp_replace(product_name, 'plant[- ]based', 'Plant-Based', 'gi') AS product_name
)
FROM {with_standard_header}
