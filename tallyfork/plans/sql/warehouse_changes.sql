WITH month_start AS (SELECT date_trunc('month', max(exported_at)) FROM order_feed),
known_orders AS (SELECT * FROM order_feed WHERE exported_at < (SELECT * FROM month_start)),
known_items AS (SELECT * FROM item_feed WHERE exported_at < (SELECT * FROM month_start)),
known_figures AS (
    WITH order_feed AS (SELECT * FROM known_orders), item_feed AS (SELECT * FROM known_items)
    SELECT * FROM {order_figures}
)
SELECT
    primary_key,
    CASE WHEN b.item_rows IS NULL THEN 'added' WHEN a.item_rows IS NULL THEN 'removed' ELSE 'changed' END AS change,
    b.order_status AS order_status_before,
    a.order_status AS order_status_after,
    b.gross_aov AS gross_aov_before,
    a.gross_aov AS gross_aov_after,
    b.item_rows AS item_rows_before,
    a.item_rows AS item_rows_after,
    b.item_cost AS item_cost_before,
    a.item_cost AS item_cost_after
FROM known_figures b
FULL JOIN order_figures a USING (primary_key)
WHERE (b.order_status, b.gross_aov, b.item_rows, b.item_cost)
    IS DISTINCT FROM (a.order_status, a.gross_aov, a.item_rows, a.item_cost)
