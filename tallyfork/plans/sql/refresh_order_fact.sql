WITH order_feed AS (SELECT * FROM orders_with_exports), item_feed AS (SELECT * FROM items_with_exports)
SELECT
    coalesce(new.primary_key, old.primary_key) AS primary_key,
    coalesce(new.order_placed_date, old.order_placed_date) AS order_placed_date,
    CASE
        WHEN old.primary_key IS NULL THEN 'inserted' WHEN new.primary_key IS NULL THEN 'deleted' ELSE 'updated'
    END AS change_kind,
    old.order_status AS old_status,
    new.order_status AS new_status,
    (old.food_aov + old.dessert_aov + old.drink_aov)::DOUBLE AS old_revenue,
    (new.food_aov + new.dessert_aov + new.drink_aov)::DOUBLE AS new_revenue
FROM {exact_order_fact} new
FULL JOIN exact_order_fact old ON old.primary_key = new.primary_key
WHERE old IS DISTINCT FROM new
