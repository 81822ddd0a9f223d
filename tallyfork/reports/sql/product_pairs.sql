WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_plu) AS baskets FROM basket_products)
SELECT
    a.product_plu AS plu_a,
    b.product_plu AS plu_b,
    count(*) AS basket_count,
    basket_count / a.baskets AS confidence_a,
    basket_count / b.baskets AS confidence_b,
    basket_count * (SELECT count(DISTINCT primary_key) FROM basket_products) / (a.baskets * b.baskets) AS lift
FROM counted a
JOIN counted b ON a.primary_key = b.primary_key AND a.product_plu < b.product_plu
GROUP BY plu_a, plu_b, a.baskets, b.baskets
HAVING basket_count >= 3
