WITH RECURSIVE products AS (
    SELECT product_plu, product_name, count(*) AS row_count
    FROM all_item_rows
    WHERE product_plu <> 'Missing' AND product_name <> ''
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.product_plu AS near, b.product_plu AS far
    FROM products a
    JOIN products b ON lower(a.product_name) = lower(b.product_name)
),
reachable AS (
    SELECT product_plu, product_plu AS other FROM products
    UNION
    SELECT product_plu, far FROM reachable JOIN links ON other = near
)
SELECT *
FROM products
JOIN (
    SELECT
        r.product_plu,
        min(other) AS family_plu,
        count(DISTINCT other) AS family_codes,
        sum(row_count)::BIGINT AS family_rows
    FROM reachable r
    JOIN products p ON p.product_plu = other
    GROUP BY r.product_plu
) USING (product_plu)
