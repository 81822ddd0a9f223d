WITH last_edits AS (
    SELECT *
    FROM catalog_edits
    QUALIFY row_number() OVER (PARTITION BY product_name, product_plu ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT c.*, NULL::BIGINT AS last_edit_id
FROM catalog_entries c
ANTI JOIN last_edits e
    ON c.product_name IS NOT DISTINCT FROM e.product_name AND c.product_plu IS NOT DISTINCT FROM e.product_plu
UNION ALL
SELECT product_name, product_plu, cleaned_name, price, rev_share, dish_type, item_brand, edit_id
FROM last_edits
WHERE NOT is_removal
