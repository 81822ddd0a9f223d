WITH sold AS (
    SELECT product_name, product_plu, coalesce(sum(total_item_cost), 0) AS revenue FROM exact_folded_lines GROUP BY ALL
),
third AS (
    SELECT * EXCLUDE (last_edit_id) FROM apply_catalog_edits
    UNION ALL BY NAME
    (
        SELECT product_name, product_plu FROM extend_catalog WHERE is_new
        EXCEPT
        SELECT product_name, product_plu FROM catalog_edits
    )
),
entries AS (
    SELECT 1 AS version, * FROM catalog_entries
    UNION ALL BY NAME SELECT 2 AS version, * FROM extend_catalog
    UNION ALL BY NAME SELECT 3 AS version, * FROM third
    UNION ALL BY NAME SELECT 4 AS version, * FROM third
    UNION ALL BY NAME SELECT 4 AS version, * FROM sold
)
SELECT
    product_name,
    product_plu,
    coalesce(min(state) FILTER (version = 1), 'absent') AS state_1,
    coalesce(min(state) FILTER (version = 2), 'absent') AS state_2,
    coalesce(min(state) FILTER (version = 3), 'absent') AS state_3,
    coalesce(min(state) FILTER (version = 4), 'absent') AS state_4,
    max(COLUMNS(['cleaned_name', 'price', 'rev_share', 'dish_type', 'item_brand'])) FILTER (version = 4),
    IF(state_1 = 'filled', coalesce(sum(revenue), 0), 0)::DOUBLE AS first_revenue,
    IF(state_3 = 'filled', coalesce(sum(revenue), 0), 0)::DOUBLE AS second_revenue
FROM (SELECT *, IF(cleaned_name IS NULL, 'pending', 'filled') AS state FROM entries)
GROUP BY product_name, product_plu
