SELECT * REPLACE (
    gross_aov::DOUBLE AS gross_aov,
    promotions_on_items::DOUBLE AS promotions_on_items,
    delivery_fee::DOUBLE AS delivery_fee,
    tips::DOUBLE AS tips,
    item_price::DOUBLE AS item_price,
    item_quantity::DOUBLE AS item_quantity,
    total_item_cost::DOUBLE AS total_item_cost
)
FROM exact_item_fact
