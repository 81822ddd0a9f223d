WITH unmapped AS (
    SELECT DISTINCT source_name, product_plu
    FROM exact_cataloged_lines
    WHERE product_name IS NULL AND source_name IS NOT NULL
),
entries AS (SELECT * FROM item_catalog WHERE product_name IS NOT NULL AND cleaned_name IS NOT NULL),
trigrams AS (
    SELECT name, unnest(grams) AS gram, len(grams) AS size
    FROM (
        SELECT name, list_distinct([lower(name)[i:i + 2] FOR i IN range(1, length(lower(name)) - 1)]) AS grams
        FROM (SELECT source_name AS name FROM unmapped UNION SELECT product_name FROM entries)
    )
),
alike AS (
    SELECT a.name AS source_name, b.name AS product_name, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM trigrams a
    JOIN trigrams b USING (gram)
    WHERE a.name IN (SELECT source_name FROM unmapped)
    GROUP BY a.name, b.name, a.size, b.size
    HAVING similarity >= 0.5
)
SELECT source_name, u.product_plu, product_name AS matched_name, cleaned_name AS suggested_name, similarity
FROM unmapped u
LEFT JOIN (SELECT * FROM alike JOIN entries USING (product_name)) m USING (source_name)
QUALIFY row_number() OVER (
    PARTITION BY source_name, u.product_plu
    ORDER BY similarity DESC, m.product_plu IS DISTINCT FROM u.product_plu, product_name, cleaned_name
) = 1
