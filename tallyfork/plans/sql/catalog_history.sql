WITH events AS (
    SELECT *, false AS is_removal FROM catalog_entries
    UNION ALL BY NAME
    SELECT *
    FROM catalog_edits
    QUALIFY row_number() OVER (PARTITION BY product_name, product_plu, edited_at ORDER BY edit_id DESC) = 1
),
effective AS (
    SELECT *, (is_removal, cleaned_name, price, rev_share, dish_type, item_brand) AS state
    FROM events
    QUALIFY is_removal
        OR state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY product_name, product_plu ORDER BY edited_at NULLS FIRST)
)
SELECT
    product_name,
    product_plu,
    (count_if(NOT is_removal) OVER in_time)::INTEGER AS version_no,
    edited_at AS valid_from,
    lead(edited_at) OVER in_time AS valid_to,
    cleaned_name, price, rev_share, dish_type, item_brand
FROM effective
WINDOW in_time AS (PARTITION BY product_name, product_plu ORDER BY edited_at NULLS FIRST)
QUALIFY NOT is_removal
