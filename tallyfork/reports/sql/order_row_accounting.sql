WITH fates AS (
    SELECT order_placed_date, gross_aov, CASE
        WHEN order_status = 'Duplicate' THEN 'duplicate_status'
        WHEN primary_key IN (SELECT primary_key FROM order_exclusions) THEN 'excluded'
        WHEN order_id IS NULL THEN 'missing_id'
        WHEN location IS NULL THEN 'unmapped_location'
        ELSE 'superseded'
    END AS fate
    FROM all_order_rows
    EXCEPT ALL
    SELECT order_placed_date, gross_aov, 'superseded' FROM clean_orders
    UNION ALL
    SELECT order_placed_date, gross_aov, 'kept' FROM clean_orders
)
SELECT
    date_trunc('month', order_placed_date)::DATE AS order_month,
    fate,
    count(*) AS row_count,
    coalesce(sum(gross_aov), 0)::DOUBLE AS sub_total
FROM fates
GROUP BY ALL
