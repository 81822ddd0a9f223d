-- The row count and the control total of each output of a full run.
SELECT output_name, row_count, coalesce(amount, 0) AS control_total
FROM (
    SELECT 'clean_orders' AS output_name, count(*) AS row_count, sum(gross_aov)::DOUBLE AS amount FROM clean_orders
    UNION ALL SELECT 'clean_items', count(*), sum(total_item_cost) FROM clean_items
    UNION ALL SELECT 'audit_orphan_items', count(*), sum(total_item_cost) FROM audit_orphan_items
    UNION ALL SELECT 'multiple_entries', count(*), sum(price_difference) FROM audit_order_totals
        WHERE aov_check = 'Multiple Entries'
    UNION ALL SELECT 'price_discrepancies', count(*), sum(price_difference) FROM audit_order_totals
        WHERE aov_check = 'Price Discrepancies'
    UNION ALL SELECT 'basket_lines', count(*), sum(quantity) FROM basket_lines
    UNION ALL SELECT 'priced_lines', count(*), sum(total_item_cost) FROM exact_priced_lines
    UNION ALL SELECT 'balanced_lines', count(*), sum(total_item_cost) FROM exact_balanced_lines
    UNION ALL SELECT 'cataloged_lines', count(*), sum(total_item_cost) FROM exact_cataloged_lines
    UNION ALL SELECT 'item_fact', count(*), sum(total_item_cost) FROM exact_item_fact
    UNION ALL SELECT 'order_fact', count(*), sum(gross_aov) FROM exact_order_fact
    UNION ALL SELECT 'extend_catalog', count(*), sum(price) FROM extend_catalog
)
