WITH labelled AS (
    SELECT
        *,
        ': Qty ' || trunc(item_quantity)::BIGINT AS quantity_text,
        product_plu || quantity_text AS code_label,
        product_name || quantity_text || ': Price ' || IF(
            abs(total_item_cost) % 0.02 = 0.005, trunc(total_item_cost, 2), round(total_item_cost, 2)
        )::DECIMAL(28, 2) AS name_label
    FROM exact_item_fact
)
SELECT
    primary_key, primary_key_alt, location, loc_with_brand, brand, order_id, order_placed_date, order_placed_time,
    channel, order_status, delivery_type, gross_aov,
    coalesce(sum(total_item_cost) FILTER (rev_share = 'Food'), 0) AS food_aov,
    coalesce(sum(total_item_cost) FILTER (rev_share = 'Dessert'), 0) AS dessert_aov,
    coalesce(sum(total_item_cost) FILTER (rev_share = 'Drink'), 0) AS drink_aov,
    promotions_on_items, delivery_fee, tips, is_test_order, payment_type,
    string_agg(code_label, '; ' ORDER BY product_plu, product_name, code_label) AS product_plu,
    string_agg(name_label, '; ' ORDER BY product_plu, product_name, name_label) AS product_name
FROM labelled
GROUP BY ALL
