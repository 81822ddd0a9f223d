WITH RECURSIVE contents AS (SELECT *, count(DISTINCT primary_key) OVER () AS all_baskets FROM basket_products),
occurrences AS (
    SELECT primary_key, all_baskets, [product_plu] AS codes
    FROM contents
    QUALIFY count(*) OVER (PARTITION BY product_plu) >= greatest(5, all_baskets / 1000)
    UNION ALL
    SELECT primary_key, all_baskets, list_append(codes, product_plu)
    FROM occurrences
    JOIN contents USING (primary_key, all_baskets)
    WHERE len(codes) < 4 AND product_plu > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, product_plu) >= greatest(5, all_baskets / 1000)
)
SELECT
    array_to_string(codes, ', ') AS product_set,
    len(codes)::INTEGER AS set_size,
    count(*) AS basket_count,
    basket_count / all_baskets AS support
FROM occurrences
GROUP BY codes, all_baskets
